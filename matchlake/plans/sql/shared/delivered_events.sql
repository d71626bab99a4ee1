-- The events of all usable event files.
SELECT file_path, delivery_id, from_first, from_last, position, item,
       path_id AS match_id,
       nullif(item ->> '$.id', '') AS event_id,
       nullif(item ->> '$.type.name', '') AS event_type,
       nullif(item ->> '$.team.name', '') AS team,
       (item ->> '$.player.id')::BIGINT AS player_id,
       nullif(item ->> '$.player.name', '') AS player_name,
       (item ->> '$.period')::INT AS match_period,
       (item ->> '$.minute')::INT AS match_minute,
       (item ->> '$.location[0]')::DOUBLE AS location_x,
       (item ->> '$.location[1]')::DOUBLE AS location_y,
       (item ->> '$.shot.xg')::DOUBLE AS xg,
       coalesce(event_type = 'Shot' AND json_type(item, '$.shot') = 'OBJECT', false) AS is_shot,
       coalesce(event_type = 'Pass' AND json_type(item, '$.pass') = 'OBJECT', false) AS is_pass
FROM {{elements}}
WHERE feed = 'events'
