WITH used AS (
    SELECT e.match_id, event_index, e.event_id, e.team, event_type, xg, shot_outcome, pass_outcome,
           s.event_id IS NOT NULL AS is_shot, p.event_id IS NOT NULL AS is_pass
    FROM match_events e LEFT JOIN shots s ON s.event_id = e.event_id LEFT JOIN passes p ON p.event_id = e.event_id
    WHERE match_period BETWEEN 1 AND 4 AND e.match_id IS NOT NULL AND event_index IS NOT NULL AND e.team IS NOT NULL
), goals AS (
    SELECT *, event_type IS NOT DISTINCT FROM 'Own Goal Against' AS is_own
    FROM used WHERE event_type = 'Own Goal Against' OR shot_outcome = 'Goal'
), leads AS (
    SELECT u.event_id, sum(if((g.team = u.team) <> is_own, 1, -1)) AS lead
    FROM used u JOIN goals g ON g.match_id = u.match_id AND (g.event_index, g.event_id) < (u.event_index, u.event_id)
    GROUP BY ALL
)
SELECT team, CASE WHEN lead > 0 THEN 'leading' WHEN lead < 0 THEN 'trailing' ELSE 'level' END AS game_state,
       count(*) AS event_count, count(*) FILTER (is_shot) AS shot_count, count(*) FILTER (shot_outcome = 'Goal') AS goals,
       coalesce(sum(xg), 0)::DOUBLE AS xg, count(*) FILTER (is_pass) AS pass_count,
       count(*) FILTER (is_pass AND pass_outcome IS NULL) AS completed_passes,
       count(*) FILTER (event_type = 'Pressure') AS pressures
FROM used LEFT JOIN leads USING (event_id)
GROUP BY ALL
