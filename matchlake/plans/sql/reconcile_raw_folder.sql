-- For a raw folder that starts empty.
SELECT file_path, feed, 'new' AS status, strlen(json_text) AS bytes
FROM {{ingest_feeds}} JOIN {{deliveries}} USING (feed, file_path, delivery_id)
