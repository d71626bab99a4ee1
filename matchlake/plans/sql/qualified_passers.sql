SELECT * FROM {{player_passing_stats}} WHERE total_passes >= 50
