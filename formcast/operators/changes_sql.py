"""SQL statements of the reports on changes between responses."""

PLAYER_TIMELINE_SQL = """
WITH crawls AS (
  SELECT league_id, fetched_at, max(snapshot_id) AS snapshot_id,
         row_number() OVER (PARTITION BY league_id ORDER BY fetched_at) AS crawl,
         lead(fetched_at) OVER (PARTITION BY league_id ORDER BY fetched_at) AS next_at
  FROM bootstrap_snapshots GROUP BY league_id, fetched_at
), listed AS (
  SELECT snapshot_id, unnest(elements) AS e, unnest(range(len(elements))) AS pos FROM bootstrap_snapshots
), states AS (
  SELECT c.*, e.id AS player_id, arg_min(e, pos) AS e
  FROM listed JOIN crawls c USING (snapshot_id) WHERE e.id IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, crawl - row_number() OVER (
    PARTITION BY league_id, player_id, e.team, e.element_type, e.now_cost, e.status ORDER BY crawl) AS run
  FROM states
)
SELECT league_id, player_id, min(fetched_at) AS valid_from, arg_max(struct_pack(t := next_at), crawl).t AS valid_to,
       e.team AS team_id, e.element_type AS position, e.now_cost AS now_cost, e.status AS status
FROM numbered GROUP BY league_id, player_id, run, e.team, e.element_type, e.now_cost, e.status
"""

POINTS_CORRECTIONS_SQL = """
WITH responses AS (
  SELECT player_id, fetched_at, any_value(history) AS history
  FROM element_summaries WHERE status = 200 AND history IS NOT NULL GROUP BY ALL
), listed AS (
  SELECT player_id, fetched_at, unnest(history) AS m, unnest(range(len(history))) AS pos FROM responses
), published AS (
  SELECT player_id, m.fixture AS fixture, fetched_at, arg_max(m, pos) AS m
  FROM listed WHERE m.fixture IS NOT NULL AND m.total_points IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT player_id, fixture, fetched_at AS corrected_at, lag(fetched_at) OVER w AS previous_at, m.round AS gameweek,
         lag(m.total_points) OVER w AS old_points, m.total_points AS new_points
  FROM published WINDOW w AS (PARTITION BY player_id, fixture ORDER BY fetched_at)
)
SELECT * FROM compared WHERE old_points <> new_points
"""
