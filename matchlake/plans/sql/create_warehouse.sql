SELECT 'matches' AS table_name, 8 AS column_count, count(*) AS row_count FROM match_results
UNION ALL SELECT 'players', 3, count(DISTINCT player_id) FROM match_events
UNION ALL SELECT 'events', 14, count(*) FROM match_events
UNION ALL SELECT 'shots', 12, count(*) FROM shots
UNION ALL SELECT 'passes', 12, count(*) FROM passes
UNION ALL SELECT 'lineups', 6, count(*) FROM lineups
