"""DuckDB SQL stating what the club-strength and lookup reports return."""

from formcast.operators.summaries_sql import HISTORY_CTE

STRENGTH_CTE = """
attack AS (
  SELECT team_id, avg(goals_scored) AS attack FROM history WHERE team_id IS NOT NULL GROUP BY team_id
),
leak AS (
  SELECT opponent_team, avg(total_points) AS leak FROM history WHERE opponent_team IS NOT NULL GROUP BY opponent_team
),
defence AS (
  SELECT opponent_team, leak,
         CASE WHEN (SELECT max(leak) FROM leak) = 0 THEN NULL ELSE leak / (SELECT max(leak) FROM leak) END AS defence
  FROM leak
)"""

TEAM_ATTACK_STRENGTH_SQL = "WITH " + HISTORY_CTE + "," + STRENGTH_CTE + "\nSELECT team_id, attack FROM attack"

TEAM_DEFENCE_STRENGTH_SQL = "WITH " + HISTORY_CTE + "," + STRENGTH_CTE + "\nSELECT opponent_team, leak, defence FROM defence"

ADD_COST_SQL = "WITH " + HISTORY_CTE + """
SELECT h.player_id, h.match_seq, p.now_cost FROM history h LEFT JOIN current_players p ON p.id = h.player_id"""

PREMIUM_TAG_SQL = "WITH " + HISTORY_CTE + """
SELECT h.player_id, h.match_seq, p.now_cost, CASE WHEN p.now_cost >= 11.0 THEN 1 ELSE 0 END AS premium_tag
FROM history h LEFT JOIN current_players p ON p.id = h.player_id"""

POSITION_ONE_HOT_SQL = "WITH " + HISTORY_CTE + """
SELECT player_id, match_seq,
       CASE WHEN position = 1 THEN 1 ELSE 0 END AS is_gk, CASE WHEN position = 2 THEN 1 ELSE 0 END AS is_def,
       CASE WHEN position = 3 THEN 1 ELSE 0 END AS is_mid, CASE WHEN position = 4 THEN 1 ELSE 0 END AS is_fwd
FROM history"""

ADD_OPPONENT_STRENGTH_SQL = "WITH " + HISTORY_CTE + "," + STRENGTH_CTE + """,
matched AS (
  SELECT h.player_id, h.match_seq, h.opponent_team, a.attack AS att, d.defence AS dfn
  FROM history h LEFT JOIN attack a ON a.team_id = h.opponent_team LEFT JOIN defence d ON d.opponent_team = h.opponent_team
)
SELECT player_id, match_seq, opponent_team,
       coalesce(att, (SELECT avg(att) FROM matched)) AS opp_att_strength,
       coalesce(dfn, (SELECT avg(dfn) FROM matched)) AS opp_def_strength
FROM matched"""

ADD_FIXTURE_DIFFICULTY_SQL = "WITH " + HISTORY_CTE + "," + STRENGTH_CTE + """
SELECT h.player_id, h.match_seq, h.opponent_team, l.leak AS fixture_difficulty
FROM history h LEFT JOIN leak l ON l.opponent_team = h.opponent_team"""

IMPUTE_OPPONENT_STRENGTH_SQL = "WITH " + HISTORY_CTE + "," + STRENGTH_CTE + """,
matched AS (
  SELECT h.player_id, h.match_seq, h.opponent_team, a.attack AS att, d.defence AS dfn
  FROM history h LEFT JOIN attack a ON a.team_id = h.opponent_team LEFT JOIN defence d ON d.opponent_team = h.opponent_team
)
SELECT player_id, match_seq, opponent_team,
       coalesce(att, (SELECT avg(att) FROM matched)) AS opp_att_strength,
       coalesce(dfn, (SELECT avg(dfn) FROM matched)) AS opp_def_strength,
       att IS NULL AS att_imputed, dfn IS NULL AS def_imputed
FROM matched"""
