WITH wanted AS (
    SELECT feed, file_path FROM {{feed_manifest}}
    UNION
    SELECT feed, file_path FROM {{deliveries}} WHERE feed = 'matches' AND well_named
), paths AS (
    SELECT feed, file_path, count(delivery_id) AS delivered,
           min(delivery_id) FILTER (is_array) AS landed,
           arg_min(json_text, delivery_id) FILTER (is_array) AS landed_text
    FROM wanted LEFT JOIN {{deliveries}} USING (feed, file_path)
    GROUP BY ALL
)
SELECT file_path, feed,
       CASE WHEN landed IS NOT NULL THEN 'landed' WHEN delivered > 0 THEN 'rejected' ELSE 'missing' END AS status,
       landed AS delivery_id, json_array_length(landed_text)::BIGINT AS records,
       delivered - (landed IS NOT NULL)::INT AS skipped
FROM paths
