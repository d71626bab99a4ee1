WITH arrivals AS (
    SELECT match_id, 'matches' AS feed, make_timestamp(epoch_us(landed_at)) AS landed FROM {{listings}}
    WHERE match_id IS NOT NULL
    UNION ALL
    SELECT path_id, feed, make_timestamp(epoch_us(landed_at)) FROM {{usable_files}} WHERE feed <> 'matches'
)
SELECT match_id, min(landed) FILTER (feed = 'matches') AS listed_at, min(landed) FILTER (feed = 'events') AS events_at,
       min(landed) FILTER (feed = 'lineups') AS lineups_at,
       CASE WHEN count(DISTINCT feed) = 3 THEN greatest(listed_at, events_at, lineups_at) END AS ready_at
FROM arrivals
GROUP BY match_id
