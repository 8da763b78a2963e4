"""DuckDB SQL stating what the per-row and per-player feature reports return."""

from formcast.operators.summaries_sql import HISTORY_CTE

FORM_CTE = HISTORY_CTE + """,
form AS (
  SELECT h.*,
    lag(total_points) OVER w AS last_points,
    avg(total_points) OVER w3 AS form_last3,
    avg(total_points) OVER w5 AS form_last5,
    avg(minutes) OVER w5 AS minutes_last5,
    CAST(sum(CASE WHEN minutes >= 60 THEN 1 ELSE 0 END) OVER w5 AS BIGINT) AS starts_last5,
    CAST(sum(goals_scored) OVER w3 AS BIGINT) AS goals_last3,
    CAST(sum(goals_scored) OVER w5 AS BIGINT) AS goals_last5,
    CAST(sum(assists) OVER w3 AS BIGINT) AS assists_last3,
    CAST(sum(assists) OVER w5 AS BIGINT) AS assists_last5,
    avg(total_points) OVER p AS season_avg,
    CASE WHEN was_home THEN coalesce(avg(CASE WHEN was_home THEN total_points END) OVER p, 0.0) ELSE 0.0 END AS home_avg,
    CASE WHEN minutes IS NULL OR minutes = 0 OR total_points IS NULL THEN 0.0
         ELSE CAST(total_points AS DOUBLE) / minutes * 90 END AS points_per_90,
    CAST(coalesce(sum(total_points) OVER p, 0) AS BIGINT) AS season_points_total,
    CAST(coalesce(sum(total_points) OVER p, 0) AS DOUBLE)
      / greatest(sum(CASE WHEN minutes > 0 THEN 1 ELSE 0 END) OVER p, 1) AS season_points_per_appearance,
    CAST(coalesce(sum(goals_scored) OVER p, 0) AS DOUBLE)
      / greatest(sum(CASE WHEN minutes > 0 THEN 1 ELSE 0 END) OVER p, 1) AS season_goal_rate,
    CAST(coalesce(sum(assists) OVER p, 0) AS DOUBLE)
      / greatest(sum(CASE WHEN minutes > 0 THEN 1 ELSE 0 END) OVER p, 1) AS season_assist_rate,
    CASE WHEN minutes >= 60 THEN 1 ELSE 0 END AS start_flag,
    CASE WHEN minutes > 0 THEN 1 ELSE 0 END AS appearances,
    lead(total_points) OVER w AS target_next_points,
    CAST(row_number() OVER w AS INTEGER) AS match_index
  FROM history h
  WINDOW w AS (PARTITION BY player_id ORDER BY gameweek ASC NULLS LAST, match_seq),
         w3 AS (PARTITION BY player_id ORDER BY gameweek ASC NULLS LAST, match_seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY player_id ORDER BY gameweek ASC NULLS LAST, match_seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         p AS (PARTITION BY player_id)
)"""


def _form_sql(columns: str) -> str:
    return "WITH " + FORM_CTE + f"\nSELECT {columns} FROM form"


FORM_FEATURES_SQL = _form_sql(
    "player_id, player_name, position, team_id, gameweek, total_points, minutes, was_home, opponent_team, "
    "goals_scored, assists, clean_sheets, match_seq, last_points, form_last3, form_last5, minutes_last5, "
    "starts_last5, goals_last3, goals_last5, assists_last3, assists_last5, season_avg, home_avg, points_per_90, "
    "season_points_total, season_points_per_appearance, season_goal_rate, season_assist_rate, start_flag, appearances"
)
SORT_HISTORY_SQL = _form_sql("player_id, match_seq, gameweek, match_index")
PARTICIPATION_FLAGS_SQL = _form_sql("player_id, match_seq, start_flag, appearances")
POINTS_PER_90_SQL = _form_sql("player_id, match_seq, points_per_90")
LAST_POINTS_SQL = _form_sql("player_id, match_seq, last_points")
ROLLING_FORM_SQL = _form_sql("player_id, match_seq, form_last3, form_last5")
ROLLING_MINUTES_SQL = _form_sql("player_id, match_seq, minutes_last5")
ROLLING_STARTS_SQL = _form_sql("player_id, match_seq, starts_last5")
ROLLING_GOALS_SQL = _form_sql("player_id, match_seq, goals_last3, goals_last5")
ROLLING_ASSISTS_SQL = _form_sql("player_id, match_seq, assists_last3, assists_last5")
SEASON_AVG_SQL = _form_sql("player_id, match_seq, season_avg")
HOME_AVG_SQL = _form_sql("player_id, match_seq, home_avg")
SEASON_POINTS_TOTAL_SQL = _form_sql("player_id, match_seq, season_points_total")
PER_APPEARANCE_RATES_SQL = _form_sql(
    "player_id, match_seq, season_points_per_appearance, season_goal_rate, season_assist_rate"
)
FUTURE_TARGET_SQL = _form_sql("player_id, match_seq, target_next_points")
