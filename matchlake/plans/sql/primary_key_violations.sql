SELECT batch_id, table_name,
       CASE table_name WHEN 'matches' THEN match_id WHEN 'players' THEN player_id
                       WHEN 'lineups' THEN match_id || ':' || player_id ELSE event_id END AS key_value,
       count(*) AS row_count
FROM {{staged_keys}}
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
