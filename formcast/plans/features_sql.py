"""DuckDB SQL stating what the training frame holds."""

from formcast.operators.form_sql import FORM_CTE
from formcast.operators.strength_sql import STRENGTH_CTE

FEATURE_TABLE_COLUMNS_SQL = (
    "player_id, player_name, position, team_id, gameweek, total_points, minutes, was_home, opponent_team, "
    "goals_scored, assists, clean_sheets, match_seq, now_cost, last_points, form_last3, form_last5, minutes_last5, "
    "starts_last5, goals_last3, goals_last5, assists_last3, assists_last5, season_avg, home_avg, points_per_90, "
    "season_points_total, season_points_per_appearance, season_goal_rate, season_assist_rate, start_flag, "
    "appearances, opp_att_strength, opp_def_strength, is_gk, is_def, is_mid, is_fwd, premium_tag, target_next_points"
)

FEATURE_TABLE_CTE = FORM_CTE + "," + STRENGTH_CTE + """,
priced AS (
  SELECT f.*, p.now_cost, a.attack AS att_raw, d.defence AS def_raw
  FROM form f
  LEFT JOIN current_players p ON p.id = f.player_id
  LEFT JOIN attack a ON a.team_id = f.opponent_team
  LEFT JOIN defence d ON d.opponent_team = f.opponent_team
),
feature_table AS (
  SELECT *,
         coalesce(att_raw, (SELECT avg(att_raw) FROM priced)) AS opp_att_strength,
         coalesce(def_raw, (SELECT avg(def_raw) FROM priced)) AS opp_def_strength,
         CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_gk, CASE WHEN position = 2 THEN 1 ELSE 0 END AS is_def,
         CASE WHEN position = 3 THEN 1 ELSE 0 END AS is_mid, CASE WHEN position = 4 THEN 1 ELSE 0 END AS is_fwd,
         CASE WHEN now_cost >= 11.0 THEN 1 ELSE 0 END AS premium_tag
  FROM priced
)"""

FEATURE_TABLE_SQL = "WITH " + FEATURE_TABLE_CTE + f"\nSELECT {FEATURE_TABLE_COLUMNS_SQL} FROM feature_table"
