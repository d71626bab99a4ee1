WITH k AS (SELECT * FROM {{staged_keys}})
SELECT batch_id, table_name, 'match_id' AS column_name, match_id AS key_value, count(*) AS row_count
FROM k ANTI JOIN (FROM k WHERE table_name = 'matches') USING (batch_id, match_id)
WHERE match_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT batch_id, table_name, 'event_id', event_id, count(*)
FROM k ANTI JOIN (FROM k WHERE table_name = 'events') USING (batch_id, event_id)
WHERE event_id IS NOT NULL
GROUP BY ALL
