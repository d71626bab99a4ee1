-- The key cells of the staged records that have the right number of cells.
SELECT batch_id, table_name,
       try_cast(regexp_extract(cells[match_cell], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)::VARCHAR AS match_id,
       try_cast(regexp_extract(cells[player_cell], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT)::VARCHAR AS player_id,
       cells[event_cell] AS event_id
FROM {{staged_records}}
WHERE has_all_cells
