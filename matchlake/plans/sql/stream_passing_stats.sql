WITH surviving AS (
    SELECT player_id, player_name, team, pass_length AS yards, pass_outcome AS outcome, pass_through_ball AS through,
           pass_switch AS switched
    FROM passes ANTI JOIN live_events USING (event_id)
    UNION ALL
    SELECT player_id, player_name, team, pass_detail.yards, pass_detail.outcome,
           pass_detail.technique = 'Through Ball', pass_detail.is_switch
    FROM {{latest_messages}}
    WHERE event_type = 'Pass' AND pass_detail IS NOT NULL
)
SELECT player_id, player_name, team, count(*) AS total_passes, count(*) - count(outcome) AS completed_passes,
       count(*) FILTER (through) AS through_balls, count(*) FILTER (switched) AS switches,
       count(*) FILTER (yards > 25) AS progressive_passes,
       ((2000 * completed_passes + total_passes) // (2 * total_passes)) / 10 AS completion_rate_pct
FROM surviving
GROUP BY player_id, player_name, team
