"""DuckDB SQL stating what the snapshot reports return, over the table
``bootstrap_snapshots``. Used by the tests as an independent statement of the
semantics; written with window functions where the Spark code uses aggregates."""

CURRENT_SNAPSHOTS_CTE = """
current_snapshots AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM bootstrap_snapshots)
  WHERE rn = 1
)"""

CURRENT_PLAYERS_CTE = CURRENT_SNAPSHOTS_CTE + """,
current_listing AS (
  SELECT c.league_id, c.fetched_at, i AS pos, c.elements[i + 1] AS e
  FROM current_snapshots c, unnest(range(len(c.elements))) AS t(i)
),
current_players AS (
  SELECT id, first_name, second_name, element_type, team, now_cost, league_id, fetched_at FROM (
    SELECT e.id AS id, e.first_name AS first_name, e.second_name AS second_name,
           e.element_type AS element_type, e.team AS team, e.now_cost AS now_cost, league_id, fetched_at,
           row_number() OVER (PARTITION BY e.id ORDER BY fetched_at DESC, pos) AS rn
    FROM current_listing)
  WHERE rn = 1 AND id IS NOT NULL
)"""

SCAN_BOOTSTRAP_SQL = """
SELECT s.snapshot_id, CAST(i AS INTEGER) AS element_pos, s.league_id, s.fetched_at,
       s.elements[i + 1].id AS player_id, s.elements[i + 1].first_name AS first_name,
       s.elements[i + 1].second_name AS second_name, s.elements[i + 1].web_name AS web_name,
       s.elements[i + 1].element_type AS element_type, s.elements[i + 1].team AS team,
       s.elements[i + 1].now_cost AS now_cost, s.elements[i + 1].status AS status
FROM bootstrap_snapshots s, unnest(range(len(s.elements))) AS t(i)
"""

CURRENT_PLAYERS_SQL = "WITH " + CURRENT_PLAYERS_CTE + "\nSELECT * FROM current_players"

PROJECT_PLAYERS_SQL = "WITH " + CURRENT_PLAYERS_CTE + """
SELECT id AS player_id, coalesce(first_name, '') || ' ' || coalesce(second_name, '') AS player_name,
       element_type AS position, team AS team_id
FROM current_players"""

BOOTSTRAP_TEAMS_SQL = "WITH " + CURRENT_SNAPSHOTS_CTE + """,
team_text AS (
  SELECT c.league_id, c.fetched_at, i AS pos, c.teams[i + 1] AS t
  FROM current_snapshots c, unnest(range(len(c.teams))) AS tt(i)
),
team_json AS (SELECT league_id, fetched_at, pos, CASE WHEN json_valid(t) THEN t END AS j FROM team_text),
team_obj AS (SELECT * FROM team_json WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
team_rows AS (
  SELECT league_id, fetched_at, pos,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS team_id,
         json_extract_string(j, '$.name') AS name, json_extract_string(j, '$.short_name') AS short_name,
         TRY_CAST(json_extract(j, '$.strength') AS INTEGER) AS strength
  FROM team_obj
)
SELECT team_id, league_id, name, short_name, strength FROM (
  SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY fetched_at DESC, pos) AS rn
  FROM team_rows WHERE team_id IS NOT NULL)
WHERE rn = 1"""

BOOTSTRAP_GAMEWEEKS_SQL = """
WITH newest AS (
  SELECT * FROM bootstrap_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
),
event_text AS (SELECT i AS pos, n.events[i + 1] AS t FROM newest n, unnest(range(len(n.events))) AS tt(i)),
event_json AS (SELECT pos, CASE WHEN json_valid(t) THEN t END AS j FROM event_text),
event_obj AS (SELECT * FROM event_json WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
event_rows AS (
  SELECT pos,
         CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS INTEGER) END AS gameweek,
         json_extract_string(j, '$.name') AS name,
         TRY_CAST(json_extract_string(j, '$.deadline_time') AS TIMESTAMPTZ) AS deadline_time,
         TRY_CAST(json_extract(j, '$.finished') AS BOOLEAN) AS finished,
         TRY_CAST(json_extract(j, '$.is_current') AS BOOLEAN) AS is_current,
         TRY_CAST(json_extract(j, '$.is_next') AS BOOLEAN) AS is_next
  FROM event_obj
)
SELECT gameweek, name, deadline_time, finished, is_current, is_next FROM (
  SELECT *, row_number() OVER (PARTITION BY gameweek ORDER BY pos) AS rn FROM event_rows WHERE gameweek IS NOT NULL)
WHERE rn = 1"""

PRICE_CHANGES_SQL = """
WITH listed AS (
  SELECT s.snapshot_id, i AS pos, s.league_id, s.fetched_at, s.elements[i + 1].id AS player_id,
         s.elements[i + 1].now_cost AS now_cost
  FROM bootstrap_snapshots s, unnest(range(len(s.elements))) AS t(i)
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id, player_id ORDER BY pos) AS rn
    FROM listed WHERE now_cost IS NOT NULL AND player_id IS NOT NULL)
  WHERE rn = 1
),
series AS (
  SELECT *, lag(now_cost) OVER (PARTITION BY player_id ORDER BY fetched_at, snapshot_id) AS previous_cost FROM firsts
)
SELECT player_id, league_id, snapshot_id, fetched_at, previous_cost, now_cost, now_cost - previous_cost AS change
FROM series WHERE previous_cost IS NOT NULL AND previous_cost <> now_cost"""
