WITH facts AS (
    SELECT match_id, team, 'shot' AS kind, shot_outcome = 'Goal' AS good, xg AS chance FROM shots
    UNION ALL SELECT match_id, team, 'pass', pass_outcome IS NULL, NULL FROM passes
    UNION ALL SELECT match_id, team, 'pressure', NULL, NULL FROM match_events WHERE event_type = 'Pressure'
)
SELECT CASE grouping(competition, season, team) WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'competition'
           ELSE 'all' END AS grain,
       competition, season, team, count(*) FILTER (kind = 'shot') AS shot_count,
       count(*) FILTER (kind = 'shot' AND good) AS goals,
       coalesce(round(sum(chance), 2), 0)::DOUBLE AS xg, count(*) FILTER (kind = 'pass') AS pass_count,
       count(*) FILTER (kind = 'pass' AND good) AS completed_passes,
       ((2000 * completed_passes + pass_count) // nullif(2 * pass_count, 0)) / 10 AS completion_rate_pct,
       count(*) FILTER (kind = 'pressure') AS pressures
FROM facts JOIN match_results USING (match_id)
GROUP BY ROLLUP (competition, season, team)
HAVING count(*) > 0
