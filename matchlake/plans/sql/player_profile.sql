WITH facts AS (
    SELECT player_id, 'listing' AS kind, first_position IS NOT NULL AS good, NULL::DECIMAL(20, 12) AS chance,
           false AS through FROM lineups
    UNION ALL SELECT player_id, 'shot', shot_outcome = 'Goal', xg, false FROM shots
    UNION ALL SELECT player_id, 'pass', pass_outcome IS NULL, NULL, pass_through_ball FROM passes
    UNION ALL SELECT player_id, 'event ' || event_type, outcome = 'Complete', NULL, false FROM match_events
)
SELECT player_id, count(*) FILTER (kind = 'listing') AS listed,
       count(*) FILTER (kind = 'listing' AND good) AS appearances,
       count(*) FILTER (kind = 'shot') AS shot_count, count(*) FILTER (kind = 'shot' AND good) AS goals,
       coalesce(sum(chance), 0)::DOUBLE AS xg, count(*) FILTER (kind = 'pass') AS pass_count,
       count(*) FILTER (kind = 'pass' AND good) AS completed_passes, count(*) FILTER (through) AS through_balls,
       count(*) FILTER (kind = 'event Pressure') AS pressures,
       count(*) FILTER (kind = 'event Dribble' AND good) AS dribbles_won,
       xg / nullif(appearances, 0) AS xg_per_appearance, pass_count / nullif(appearances, 0) AS passes_per_appearance
FROM facts
WHERE player_id IS NOT NULL
GROUP BY player_id
