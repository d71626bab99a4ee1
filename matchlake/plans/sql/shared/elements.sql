-- The array elements of all usable deliveries.
SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS position
FROM (SELECT * EXCLUDE (json_text), json_extract(json_text, '$[*]') AS items FROM {{usable_files}})
