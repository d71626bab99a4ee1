WITH taken AS (
    SELECT path_id AS match_id, max(delivery_id) AS delivery_id FROM {{usable_files}} WHERE feed = 'events' GROUP BY ALL
), fresh AS (
    SELECT delivery_id, event_id, is_shot, is_pass FROM {{delivered_events}} WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, event_id ORDER BY position) = 1
), stored AS (
    SELECT match_id, 'event' AS kind FROM match_events
    UNION ALL SELECT match_id, 'shot' FROM shots
    UNION ALL SELECT match_id, 'pass' FROM passes
)
SELECT match_id, if(match_id IN (SELECT match_id FROM stored), 'replaced', 'inserted') AS change, delivery_id,
       count(event_id) AS event_rows, count(*) FILTER (is_shot) AS shot_rows, count(*) FILTER (is_pass) AS pass_rows
FROM taken LEFT JOIN fresh USING (delivery_id)
GROUP BY match_id, delivery_id
UNION ALL
SELECT match_id, 'kept', NULL, count(*) FILTER (kind = 'event'), count(*) FILTER (kind = 'shot'),
       count(*) FILTER (kind = 'pass')
FROM stored ANTI JOIN taken USING (match_id)
GROUP BY match_id
