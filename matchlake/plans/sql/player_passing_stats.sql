WITH totals AS (
    SELECT player_id, player_name, team, count(*) AS n, count(*) - count(pass_outcome) AS arrived,
           sum(pass_length) AS yards, count(pass_length) AS measured,
           count(nullif(pass_through_ball, false)) AS through_balls,
           count(nullif(pass_switch, false)) AS switches, count(nullif(pass_length > 25, false)) AS progressive_passes
    FROM passes
    GROUP BY ALL
)
SELECT player_id, player_name, team, n AS total_passes, arrived AS completed_passes,
       ((2000 * arrived + n) // (2 * n)) / 10 AS completion_rate_pct,
       sign(yards) * ((floor(20 * abs(yards))::BIGINT + measured) // nullif(2 * measured, 0)) / 10 AS avg_pass_length,
       through_balls, switches, progressive_passes
FROM totals
