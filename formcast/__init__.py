"""formcast: feature engineering, backtesting and forecasting of fantasy-football
player points on Apache Spark.

Stored API responses (game-state snapshots, fixture lists and per-player summaries)
are flattened into a player-by-match history; window functions and joins derive
rolling form, season and opponent-strength features; gradient-boosted trees
are fitted, evaluated by holdout and walk-forward validation, and used to rank
players by predicted points for the next gameweek.

Subpackages:

* ``sources``   -- readers and writers for stored responses, the history CSV and tables
* ``operators`` -- DataFrame -> DataFrame building blocks (parsing, windows, joins, model)
* ``functions`` -- small column-expression helpers and distributed ranking
* ``plans``     -- composed jobs: build the history, the feature table, evaluate, predict
* ``streaming`` -- incremental ingestion of new responses with Structured Streaming
"""

__version__ = "0.1.0"
