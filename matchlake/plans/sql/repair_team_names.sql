WITH team_rows AS (
    SELECT 'match_events' AS table_name, match_id, player_id, team FROM match_events
    UNION ALL SELECT 'shots', match_id, player_id, team FROM shots
    UNION ALL SELECT 'passes', match_id, player_id, team FROM passes
    UNION ALL SELECT 'lineups', match_id, player_id, team FROM lineups
), sides AS (
    SELECT match_id, home_team AS side FROM match_results UNION SELECT match_id, away_team FROM match_results
), named AS (
    SELECT r.*, (SELECT CASE WHEN bool_or(side = r.team) THEN r.team WHEN count(*) = 1 THEN min(side) END FROM sides s
                 WHERE s.match_id = r.match_id AND lower(trim(side, ' ')) = lower(trim(r.team, ' '))) AS side
    FROM team_rows r
)
SELECT r.table_name, r.match_id, r.team AS old_team, coalesce(r.side, r.team, entry.side) AS new_team,
       CASE WHEN r.side = r.team THEN 'kept' WHEN r.side IS NOT NULL THEN 'respelled'
            WHEN r.team IS NULL AND entry.side IS NOT NULL THEN 'filled' ELSE 'unresolved' END AS repair_kind,
       count(*) AS row_count
FROM named r LEFT JOIN (FROM named WHERE table_name = 'lineups') entry USING (match_id, player_id)
GROUP BY ALL
