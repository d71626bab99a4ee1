SELECT d.feed, d.delivery_id, d.file_path,
       CASE WHEN NOT d.well_named THEN 'bad_path'
            WHEN regexp_full_match(coalesce(d.json_text, ''), '\s*') THEN 'empty'
            WHEN NOT json_valid(d.json_text) THEN 'malformed'
            WHEN NOT d.is_array THEN 'not_array'
            WHEN d.delivery_id = f.delivery_id THEN 'first'
            WHEN d.json_text = f.json_text THEN 'repeat'
            ELSE 'changed' END AS status,
       CASE WHEN d.well_named AND d.is_array THEN json_array_length(d.json_text)::BIGINT END AS records
FROM {{deliveries}} d
LEFT JOIN (SELECT * FROM {{usable_files}} WHERE from_first = 1) f USING (feed, file_path)
