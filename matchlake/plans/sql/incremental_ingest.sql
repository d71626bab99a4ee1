SELECT f.file_path, path_id AS match_id, delivery_id, count(position) AS event_rows,
       count(*) FILTER (is_shot) AS shot_rows, count(*) FILTER (is_pass) AS pass_rows
FROM {{usable_files}} f LEFT JOIN {{delivered_events}} e USING (delivery_id)
WHERE feed = 'events' AND f.from_first = 1
GROUP BY ALL
