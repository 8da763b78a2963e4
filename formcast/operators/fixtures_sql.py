"""DuckDB SQL stating what the fixture-list reports return, over ``fixture_feeds``."""

FEEDS_CHECKED_CTE = """
feeds_json AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM fixture_feeds),
feeds_shape AS (
  SELECT *, json_type(jb) AS jtype,
         coalesce(list_bool_and(list_transform(json_extract(jb, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true) AS all_objects
  FROM feeds_json
),
feeds_checked AS (
  SELECT feed_id, league_id, fetched_at, status, body,
         CASE WHEN status <> 200 THEN 'status'
              WHEN body IS NULL THEN 'empty'
              WHEN jb IS NULL OR jtype <> 'ARRAY' OR NOT all_objects THEN 'malformed' END AS reason
  FROM feeds_shape
)"""

FIXTURES_CTE = FEEDS_CHECKED_CTE + """,
chosen_feeds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY fetched_at DESC, feed_id DESC) AS rn
    FROM feeds_checked WHERE reason IS NULL)
  WHERE rn = 1
),
fixture_lists AS (
  SELECT league_id, feed_id,
         from_json(body, '[{"id":"BIGINT","event":"INTEGER","finished":"BOOLEAN","kickoff_time":"VARCHAR","team_h":"BIGINT","team_a":"BIGINT","team_h_score":"INTEGER","team_a_score":"INTEGER"}]') AS fl
  FROM chosen_feeds
),
fixtures AS (
  SELECT league_id, CAST(i AS INTEGER) AS fixture_seq, feed_id, fl[i + 1].id AS fixture_id,
         fl[i + 1].event AS event, fl[i + 1].finished AS finished,
         TRY_CAST(fl[i + 1].kickoff_time AS TIMESTAMPTZ) AS kickoff_time,
         fl[i + 1].team_h AS team_h, fl[i + 1].team_a AS team_a,
         fl[i + 1].team_h_score AS team_h_score, fl[i + 1].team_a_score AS team_a_score
  FROM fixture_lists, unnest(range(len(fl))) AS t(i)
)"""

NEXT_FIXTURE_MAP_CTE = FIXTURES_CTE + """,
upcoming AS (SELECT * FROM fixtures WHERE event IS NOT NULL AND NOT coalesce(finished, false)),
next_fixtures AS (SELECT * FROM upcoming WHERE event = (SELECT min(event) FROM upcoming)),
next_sides AS (
  SELECT team_h AS team_id, team_a AS opponent_team, true AS was_home, event, fixture_id, league_id, fixture_seq FROM next_fixtures
  UNION ALL
  SELECT team_a, team_h, false, event, fixture_id, league_id, fixture_seq FROM next_fixtures
),
next_fixture_map AS (
  SELECT team_id, opponent_team, was_home, event AS next_gw, fixture_id FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY league_id DESC, fixture_seq DESC) AS rn
    FROM next_sides WHERE team_id IS NOT NULL)
  WHERE rn = 1
)"""

PARSE_FIXTURE_FEEDS_SQL = "WITH " + FIXTURES_CTE + "\nSELECT * FROM fixtures"

INVALID_FIXTURE_FEEDS_SQL = "WITH " + FEEDS_CHECKED_CTE + """
SELECT feed_id, league_id, fetched_at, status, reason FROM feeds_checked WHERE reason IS NOT NULL"""

UPCOMING_FIXTURES_SQL = "WITH " + FIXTURES_CTE + """
SELECT * FROM fixtures WHERE event IS NOT NULL AND NOT coalesce(finished, false)"""

NEXT_GAMEWEEK_FIXTURES_SQL = "WITH " + NEXT_FIXTURE_MAP_CTE + """
SELECT league_id, fixture_seq, fixture_id, event, team_h, team_a FROM next_fixtures"""

NEXT_FIXTURE_MAP_SQL = "WITH " + NEXT_FIXTURE_MAP_CTE + "\nSELECT * FROM next_fixture_map"

SCAN_FIXTURES_SQL = "WITH " + FEEDS_CHECKED_CTE + """,
valid_lists AS (
  SELECT league_id, feed_id, fetched_at,
         from_json(body, '[{"id":"BIGINT","event":"INTEGER","finished":"BOOLEAN","kickoff_time":"VARCHAR","team_h":"BIGINT","team_a":"BIGINT","team_h_score":"INTEGER","team_a_score":"INTEGER"}]') AS fl
  FROM feeds_checked WHERE reason IS NULL
)
SELECT league_id, CAST(i AS INTEGER) AS fixture_seq, feed_id, fl[i + 1].id AS fixture_id,
       fl[i + 1].event AS event, fl[i + 1].finished AS finished,
       TRY_CAST(fl[i + 1].kickoff_time AS TIMESTAMPTZ) AS kickoff_time,
       fl[i + 1].team_h AS team_h, fl[i + 1].team_a AS team_a,
       fl[i + 1].team_h_score AS team_h_score, fl[i + 1].team_a_score AS team_a_score, fetched_at
FROM valid_lists, unnest(range(len(fl))) AS t(i)"""
