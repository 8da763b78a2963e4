"""SQL statement of the workload report."""

from formcast.operators.summaries_sql import FLAT_CTE

MATCH_WORKLOAD_SQL = "WITH " + FLAT_CTE + """,
played AS (
  SELECT player_id, match_seq, m.fixture AS fixture, m.round AS gameweek, m.kickoff_time AS kickoff_time, m.minutes AS minutes
  FROM flat WHERE m.kickoff_time IS NOT NULL
)
SELECT p.player_id, p.fixture, p.gameweek, p.kickoff_time, p.minutes,
       CAST(coalesce(sum(e.minutes) FILTER (WHERE e.kickoff_time >= p.kickoff_time - INTERVAL 14 DAY), 0) AS BIGINT) AS recent_minutes,
       count(*) FILTER (WHERE e.minutes > 0 AND e.kickoff_time >= p.kickoff_time - INTERVAL 14 DAY) AS recent_appearances,
       (epoch(p.kickoff_time) - epoch(max(e.kickoff_time) FILTER (WHERE e.minutes > 0))) / 86400 AS rest_days
FROM played p LEFT JOIN played e ON e.player_id = p.player_id AND e.kickoff_time < p.kickoff_time
GROUP BY p.player_id, p.match_seq, p.fixture, p.gameweek, p.kickoff_time, p.minutes"""
