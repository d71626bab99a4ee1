WITH s AS (
    SELECT match_id, team, count(*) AS attempts, count(*) FILTER (shot_outcome IN ('Goal', 'Saved')) AS on_target
    FROM shots GROUP BY ALL
), p AS (
    SELECT match_id, team, count(*) AS played, count(*) - count(pass_outcome) AS arrived FROM passes GROUP BY ALL
), e AS (
    SELECT match_id, team, count(*) FILTER (event_type = 'Pressure') AS pressed,
           count(*) FILTER (event_type = 'Ball Recovery') AS won
    FROM match_events GROUP BY ALL
), l AS (
    SELECT match_id, team, count(first_position) AS used FROM lineups GROUP BY ALL
)
SELECT match_id, side, team, goals, coalesce(attempts, 0) AS shot_count, coalesce(on_target, 0) AS shots_on_target,
       xg::DOUBLE AS xg, coalesce(played, 0) AS pass_count, coalesce(arrived, 0) AS completed_passes,
       ((2000 * coalesce(played, 0) + sum(played) OVER game) // (2 * sum(played) OVER game)) / 10 AS pass_share_pct,
       coalesce(pressed, 0) AS pressures, coalesce(won, 0) AS recoveries, coalesce(used, 0) AS players_used
FROM {{sides}}
LEFT JOIN s USING (match_id, team) LEFT JOIN p USING (match_id, team)
LEFT JOIN e USING (match_id, team) LEFT JOIN l USING (match_id, team)
WINDOW game AS (PARTITION BY match_id)
