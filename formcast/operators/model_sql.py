"""DuckDB SQL stating what the model-input reports return."""

from formcast.operators.scoring_sql import FEATURE_INPUTS
from formcast.plans.features_sql import FEATURE_TABLE_CTE

_ALL_INPUTS_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in FEATURE_INPUTS)

COMPLETE_CASES_SQL = "WITH " + FEATURE_TABLE_CTE + f"""
SELECT player_id, match_seq, gameweek, target_next_points AS label
FROM feature_table WHERE {_ALL_INPUTS_PRESENT} AND target_next_points IS NOT NULL"""

ASSEMBLE_FEATURES_SQL = "WITH " + FEATURE_TABLE_CTE + f"""
SELECT player_id, match_seq, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURE_INPUTS)}] AS features,
       CAST(target_next_points AS DOUBLE) AS label
FROM feature_table WHERE {_ALL_INPUTS_PRESENT} AND target_next_points IS NOT NULL"""

TRAIN_TEST_SPLIT_SQL = "WITH " + FEATURE_TABLE_CTE + f"""
SELECT player_id, match_seq,
       substr(md5(concat_ws(':', '42', CAST(player_id AS VARCHAR), CAST(match_seq AS VARCHAR))), 1, 1) < '4' AS is_test
FROM feature_table WHERE {_ALL_INPUTS_PRESENT} AND target_next_points IS NOT NULL"""

WALK_FORWARD_FOLDS_SQL = "WITH " + FEATURE_TABLE_CTE + f""",
rows_by_week AS (
  SELECT gameweek, count(*) AS n FROM feature_table
  WHERE {_ALL_INPUTS_PRESENT} AND total_points IS NOT NULL AND gameweek IS NOT NULL GROUP BY gameweek
),
weeks AS (SELECT CAST(g AS INTEGER) AS g FROM range(8, (SELECT max(gameweek) FROM rows_by_week)) AS t(g))
SELECT CAST(w.g + 1 AS INTEGER) AS test_gameweek,
       CAST((SELECT coalesce(sum(n), 0) FROM rows_by_week r WHERE r.gameweek <= w.g) AS BIGINT) AS n_train,
       CAST((SELECT coalesce(sum(n), 0) FROM rows_by_week r WHERE r.gameweek = w.g + 1) AS BIGINT) AS n_test
FROM weeks w
WHERE (SELECT coalesce(sum(n), 0) FROM rows_by_week r WHERE r.gameweek = w.g + 1) >= 30
  AND (SELECT coalesce(sum(n), 0) FROM rows_by_week r WHERE r.gameweek <= w.g) > 0"""
