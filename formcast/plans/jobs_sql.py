"""DuckDB SQL for the headline counts report."""

from formcast.operators.bootstrap_sql import BOOTSTRAP_GAMEWEEKS_SQL, BOOTSTRAP_TEAMS_SQL
from formcast.operators.summaries_sql import HISTORY_CTE

DATASET_OVERVIEW_SQL = "WITH " + HISTORY_CTE + f""",
teams AS ({BOOTSTRAP_TEAMS_SQL}),
gameweeks AS ({BOOTSTRAP_GAMEWEEKS_SQL})
SELECT (SELECT count(*) FROM teams) AS n_teams, (SELECT count(*) FROM current_players) AS n_players,
       (SELECT count(*) FROM gameweeks) AS n_gameweeks, (SELECT count(*) FROM history) AS n_history_rows"""
