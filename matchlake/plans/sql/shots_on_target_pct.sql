SELECT player_id, player_name, team, total_shots, shots_on_target,
       ((2000 * shots_on_target + total_shots) // (2 * total_shots)) / 10 AS shots_on_target_pct
FROM {{player_shooting_stats}}
