SELECT row_number() OVER (ORDER BY total_xg DESC NULLS FIRST, player_id, player_name, team) AS place,
       player_id, player_name, team, total_xg, goals, goals_minus_xg
FROM {{player_shooting_stats}}
QUALIFY place <= 10
