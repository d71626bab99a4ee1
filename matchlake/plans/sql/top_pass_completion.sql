SELECT row_number() OVER (ORDER BY completion_rate_pct DESC, player_id, player_name, team) AS place,
       player_id, player_name, team, total_passes, completed_passes, completion_rate_pct
FROM {{qualified_passers}}
QUALIFY place <= 10
