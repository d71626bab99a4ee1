SELECT player_id, player_name, team, total_passes, completed_passes,
       double(round(CAST(100 * completed_passes AS decimal(19, 0)) / total_passes, 1)) AS completion_rate_pct,
       double(round(try_divide(yards, CAST(measured AS decimal(19, 0))), 1)) AS avg_pass_length,
       through_balls, switches, progressive_passes
FROM (
    SELECT player_id, player_name, team,
           count(*) AS total_passes,
           count_if(pass_outcome IS NULL) AS completed_passes,
           sum(pass_length) AS yards,
           count(pass_length) AS measured,
           count_if(pass_through_ball) AS through_balls,
           count_if(pass_switch) AS switches,
           count_if(pass_length > 25) AS progressive_passes
    FROM {database}.passes
    GROUP BY ALL
)
