SELECT event_id, match_id, team, player_id, player_name, match_minute, location_x, location_y, xg,
       nullif(item ->> '$.shot.outcome.name', '') AS shot_outcome,
       nullif(item ->> '$.shot.technique.name', '') AS shot_technique,
       nullif(item ->> '$.shot.body_part.name', '') AS shot_body_part
FROM {{delivered_events}}
WHERE from_first = 1 AND is_shot
