-- For a raw folder and a warehouse that start empty.
WITH complete AS (
    SELECT match_id, file_path, delivery_id FROM {{feed_manifest}} JOIN {{usable_files}} USING (feed, file_path)
    WHERE from_first = 1
    QUALIFY count(*) OVER (PARTITION BY match_id) = 2
), loaded AS (
    FROM {{delivered_events}} SEMI JOIN complete USING (file_path, delivery_id)
)
SELECT 'matches' AS table_name, 8 AS column_count, count(DISTINCT match_id) AS row_count FROM complete
UNION ALL SELECT 'players', 3, count(DISTINCT player_id) FROM loaded
UNION ALL SELECT 'events', 14, count(*) FROM loaded
UNION ALL SELECT 'shots', 12, count(*) FROM loaded WHERE is_shot
UNION ALL SELECT 'passes', 12, count(*) FROM loaded WHERE is_pass
UNION ALL SELECT 'lineups', 6, coalesce(sum(json_array_length(item, '$.lineup')), 0)::BIGINT
FROM {{elements}} SEMI JOIN complete USING (file_path, delivery_id)
