SELECT team, count(listed) AS squad_size, count(side) AS sides, coalesce(sum(scored), 0)::BIGINT AS goals,
       coalesce(sum(xg), 0)::DOUBLE AS total_xg, count(*) FILTER (arrived) AS completed_passes,
       count(*) FILTER (pass_through_ball) AS key_passes, count(event_type) AS pressures
FROM (
    SELECT team, player_id AS listed FROM {{distinct_players}}
    UNION ALL BY NAME SELECT team, side FROM {{sides}}
    UNION ALL BY NAME (SELECT team, count(*) FILTER (shot_outcome = 'Goal') AS scored, round(sum(xg), 2) AS xg
                       FROM shots GROUP BY team, player_id, player_name)
    UNION ALL BY NAME SELECT team, pass_outcome IS NULL AS arrived, pass_through_ball FROM passes
    UNION ALL BY NAME SELECT team, event_type FROM match_events WHERE event_type = 'Pressure'
)
GROUP BY team
