"""DuckDB SQL stating what the baseline and scoring reports return."""

from formcast.operators.fixtures_sql import NEXT_FIXTURE_MAP_CTE
from formcast.plans.features_sql import FEATURE_TABLE_COLUMNS_SQL, FEATURE_TABLE_CTE

FEATURE_INPUTS = [
    "last_points", "form_last3", "form_last5", "minutes_last5", "starts_last5", "goals_last3", "goals_last5",
    "assists_last3", "assists_last5", "season_avg", "home_avg", "opp_def_strength", "opp_att_strength", "was_home",
    "minutes", "goals_scored", "assists", "is_gk", "is_def", "is_mid", "is_fwd", "points_per_90",
    "season_points_total", "season_points_per_appearance", "season_goal_rate", "season_assist_rate", "premium_tag",
]

FILLED_INPUTS_SQL = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0) AS {c}" for c in FEATURE_INPUTS)

BASELINE_CTE = FEATURE_TABLE_CTE + """,
baseline AS (
  SELECT *, form_last3 * coalesce(minutes_last5 / 90.0, 1.0) + 0.0 AS expected_points_baseline FROM feature_table
),
latest_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY gameweek DESC NULLS FIRST, match_seq DESC) AS rn
    FROM baseline)
  WHERE rn = 1
)"""

BASELINE_EXPECTED_POINTS_SQL = "WITH " + BASELINE_CTE + "\nSELECT player_id, match_seq, expected_points_baseline FROM baseline"

EVALUATE_BASELINE_SQL = "WITH " + BASELINE_CTE + """
SELECT avg(abs(target_next_points - expected_points_baseline)) AS baseline_mae, count(*) AS n_rows
FROM baseline WHERE target_next_points IS NOT NULL AND expected_points_baseline IS NOT NULL"""

LATEST_STATE_PER_PLAYER_SQL = "WITH " + BASELINE_CTE + f"\nSELECT {FEATURE_TABLE_COLUMNS_SQL} FROM latest_state"

BASELINE_TOP_FORM_SQL = "WITH " + BASELINE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY expected_points_baseline DESC NULLS LAST, player_id) AS INTEGER) AS rank,
       player_id, player_name, position, team_id, expected_points_baseline
FROM latest_state
ORDER BY expected_points_baseline DESC NULLS LAST, player_id
LIMIT 15"""

SCORING_CTE = BASELINE_CTE + "," + NEXT_FIXTURE_MAP_CTE.strip() + """,
scoring_context AS (
  SELECT l.* EXCLUDE (opponent_team, was_home, now_cost, opp_att_strength, opp_def_strength),
         m.opponent_team, m.was_home, lk.leak AS fixture_difficulty,
         a.attack AS att_new, d.defence AS def_new, CAST(p.now_cost AS DOUBLE) / 10.0 AS now_cost
  FROM latest_state l
  LEFT JOIN next_fixture_map m ON m.team_id = l.team_id
  LEFT JOIN leak lk ON lk.opponent_team = m.opponent_team
  LEFT JOIN attack a ON a.team_id = m.opponent_team
  LEFT JOIN defence d ON d.opponent_team = m.opponent_team
  LEFT JOIN current_players p ON p.id = l.player_id
),
scoring_rows AS (
  SELECT * EXCLUDE (att_new, def_new),
         coalesce(att_new, (SELECT avg(att_new) FROM scoring_context)) AS opp_att_strength,
         coalesce(def_new, (SELECT avg(def_new) FROM scoring_context)) AS opp_def_strength
  FROM scoring_context
)"""

APPLY_NEXT_FIXTURE_CONTEXT_SQL = "WITH " + SCORING_CTE + """
SELECT player_id, team_id, opponent_team, was_home, fixture_difficulty FROM scoring_rows"""

ADD_CURRENT_COST_SQL = "WITH " + SCORING_CTE + "\nSELECT player_id, now_cost FROM scoring_rows"

SCORING_ROWS_SQL = "WITH " + SCORING_CTE + f"""
SELECT player_id, player_name, position, team_id, opponent_team, fixture_difficulty, now_cost, {FILLED_INPUTS_SQL}
FROM scoring_rows"""

FILL_MISSING_FEATURES_SQL = "WITH " + FEATURE_TABLE_CTE + f"\nSELECT player_id, match_seq, {FILLED_INPUTS_SQL} FROM feature_table"
