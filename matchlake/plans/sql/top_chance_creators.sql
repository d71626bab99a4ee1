SELECT player_id, player_name, team, through_balls AS key_passes, total_passes,
       ((20000 * through_balls + total_passes) // (2 * total_passes)) / 100 AS key_pass_rate_pct,
       row_number() OVER (ORDER BY through_balls DESC, player_id, player_name, team) AS place
FROM {{player_passing_stats}}
WHERE through_balls > 0
