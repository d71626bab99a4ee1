SELECT event_id, match_id, (item ->> '$.index')::INT AS event_index, match_period,
       nullif(item ->> '$.timestamp', '') AS clock, match_minute, (item ->> '$.second')::INT AS match_second,
       event_type, team, player_id, player_name, location_x, location_y,
       nullif(item ->> ('/' || replace(replace(lower(event_type), ' ', '_'), '/', '~1') || '/outcome/name'), '')
           AS outcome
FROM {{delivered_events}}
WHERE from_first = 1
