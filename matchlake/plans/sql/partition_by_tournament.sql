WITH all_rows AS (
    SELECT match_id, 'match' AS kind FROM match_results
    UNION ALL SELECT match_id, 'event' FROM match_events
    UNION ALL SELECT match_id, 'shot' FROM shots
    UNION ALL SELECT match_id, 'pass' FROM passes
    UNION ALL SELECT match_id, 'lineup' FROM lineups
)
SELECT match_results.match_id IS NOT NULL AS listed, competition, season,
       count(*) FILTER (kind = 'match') AS match_rows, count(*) FILTER (kind = 'event') AS event_rows,
       count(*) FILTER (kind = 'shot') AS shot_rows, count(*) FILTER (kind = 'pass') AS pass_rows,
       count(*) FILTER (kind = 'lineup') AS lineup_rows
FROM all_rows LEFT JOIN match_results ON all_rows.match_id = match_results.match_id
GROUP BY ALL
