"""DuckDB SQL stating what the player-summary and history reports return, over
``element_summaries`` and ``bootstrap_snapshots``."""

from formcast.operators.bootstrap_sql import CURRENT_PLAYERS_CTE

LATEST_USABLE_CTE = """
latest_usable AS (
  SELECT player_id, fetched_at, history FROM (
    SELECT player_id, fetched_at, history,
           row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC) AS rn
    FROM element_summaries WHERE status = 200 AND history IS NOT NULL)
  WHERE rn = 1
)"""

FLAT_CTE = LATEST_USABLE_CTE + """,
flat AS (
  SELECT l.player_id, CAST(i AS BIGINT) AS match_seq, l.fetched_at, l.history[i + 1] AS m
  FROM latest_usable l, unnest(range(len(l.history))) AS t(i)
)"""

HISTORY_CTE = CURRENT_PLAYERS_CTE + "," + FLAT_CTE + """,
history AS (
  SELECT f.player_id, coalesce(p.first_name, '') || ' ' || coalesce(p.second_name, '') AS player_name,
         p.element_type AS position, p.team AS team_id, f.m.round AS gameweek,
         f.m.total_points AS total_points, f.m.minutes AS minutes, f.m.was_home AS was_home,
         f.m.opponent_team AS opponent_team, f.m.goals_scored AS goals_scored, f.m.assists AS assists,
         f.m.clean_sheets AS clean_sheets, f.match_seq
  FROM flat f JOIN current_players p ON p.id = f.player_id
)"""

LATEST_PLAYER_SUMMARIES_SQL = "WITH " + LATEST_USABLE_CTE + """
SELECT player_id, fetched_at, CAST(len(history) AS INTEGER) AS n_matches,
       list_max(list_transform(history, lambda m: m.round)) AS max_round
FROM latest_usable"""

FLATTEN_HISTORY_SQL = "WITH " + FLAT_CTE + """
SELECT player_id, match_seq, fetched_at, m.round AS gameweek, m.total_points AS total_points,
       m.minutes AS minutes, m.was_home AS was_home, m.opponent_team AS opponent_team,
       m.goals_scored AS goals_scored, m.assists AS assists, m.clean_sheets AS clean_sheets,
       m.fixture AS fixture, m.kickoff_time AS kickoff_time, m.bonus AS bonus, m.value AS value
FROM flat"""

CURRENT_MATCH_ROWS_SQL = "WITH " + FLAT_CTE + """
SELECT player_id, match_seq, fetched_at, m.round AS gameweek, m.total_points AS total_points,
       m.minutes AS minutes, m.was_home AS was_home, m.opponent_team AS opponent_team,
       m.goals_scored AS goals_scored, m.assists AS assists, m.clean_sheets AS clean_sheets
FROM flat"""

HISTORY_SQL = "WITH " + HISTORY_CTE + "\nSELECT * FROM history"

FAILED_SUMMARY_FETCHES_SQL = """
WITH failed AS (
  SELECT DISTINCT player_id, fetched_at, status FROM element_summaries
  WHERE NOT (status = 200 AND history IS NOT NULL)
)
SELECT f.player_id, f.fetched_at, f.status,
       EXISTS (SELECT 1 FROM element_summaries u
               WHERE u.player_id = f.player_id AND u.status = 200 AND u.history IS NOT NULL
                 AND u.fetched_at > f.fetched_at) AS recovered
FROM failed f"""

PLAYER_HISTORY_PREVIEW_SQL = "WITH " + CURRENT_PLAYERS_CTE + "," + LATEST_USABLE_CTE + """,
target AS (SELECT elements[1].id AS pid FROM current_snapshots ORDER BY league_id LIMIT 1),
chosen AS (SELECT l.* FROM latest_usable l JOIN target ON l.player_id = target.pid),
firsts AS (
  SELECT c.player_id, CAST(i AS BIGINT) AS match_seq, CAST(len(c.history) AS INTEGER) AS n_matches, c.history[i + 1] AS m
  FROM chosen c, unnest(range(least(3, len(c.history)))) AS t(i)
)
SELECT f.player_id, f.match_seq,
       CASE WHEN p.id IS NOT NULL THEN coalesce(p.first_name, '') || ' ' || coalesce(p.second_name, '') END AS player_name,
       f.n_matches, f.m.round AS gameweek, f.m.total_points AS total_points, f.m.minutes AS minutes,
       f.m.opponent_team AS opponent_team
FROM firsts f LEFT JOIN current_players p ON p.id = f.player_id"""

SCAN_PLAYER_HISTORY_SQL = """
SELECT s.player_id, s.fetched_at, s.status, CAST(i AS BIGINT) AS match_seq, s.history[i + 1].round AS gameweek,
       s.history[i + 1].total_points AS total_points, s.history[i + 1].minutes AS minutes,
       s.history[i + 1].was_home AS was_home, s.history[i + 1].opponent_team AS opponent_team,
       s.history[i + 1].goals_scored AS goals_scored, s.history[i + 1].assists AS assists,
       s.history[i + 1].clean_sheets AS clean_sheets, s.history[i + 1].fixture AS fixture,
       s.history[i + 1].kickoff_time AS kickoff_time, s.history[i + 1].bonus AS bonus, s.history[i + 1].value AS value
FROM element_summaries s, unnest(range(len(s.history))) AS t(i)
WHERE s.history IS NOT NULL"""

FETCH_HEALTH_SQL = """
WITH responses AS (
  SELECT DISTINCT player_id, fetched_at, (status = 200 AND history IS NOT NULL) AS usable FROM element_summaries
),
marked AS (
  SELECT r.*, NOT r.usable AND EXISTS (
           SELECT 1 FROM element_summaries u
           WHERE u.player_id = r.player_id AND u.status = 200 AND u.history IS NOT NULL AND u.fetched_at > r.fetched_at
         ) AS recovered
  FROM responses r
)
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_responses,
       count(*) FILTER (WHERE usable) AS n_usable, count(*) FILTER (WHERE NOT usable) AS n_failed,
       count(*) FILTER (WHERE recovered) AS n_recovered,
       count(*) FILTER (WHERE NOT usable) / count(*) AS failure_share
FROM marked GROUP BY 1"""
