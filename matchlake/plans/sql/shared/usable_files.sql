-- The usable deliveries, numbered within their path from either end.
SELECT *,
       row_number() OVER (PARTITION BY file_path ORDER BY delivery_id) AS from_first,
       row_number() OVER (PARTITION BY file_path ORDER BY delivery_id DESC) AS from_last
FROM {{deliveries}}
WHERE well_named AND is_array
