WITH s AS (SELECT player_id, player_name, team, total_shots, total_xg, goals FROM {{player_shooting_stats}})
SELECT *, max(greatest(total_xg, goals)) OVER (PARTITION BY team_filter) + 0.5 AS max_val,
       CASE WHEN row_number() OVER best <= 10 THEN row_number() OVER best END AS top_place
FROM (SELECT team AS team_filter, * FROM s WHERE team IS NOT NULL UNION ALL SELECT NULL, * FROM s)
WINDOW best AS (PARTITION BY team_filter ORDER BY total_xg DESC NULLS FIRST, player_id, player_name, team)
