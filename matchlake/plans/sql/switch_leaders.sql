SELECT row_number() OVER (ORDER BY switches DESC, player_id, player_name, team) AS place, *
FROM {{player_passing_stats}}
QUALIFY place <= 15
