SELECT event_id, row_number() OVER (ORDER BY match_date NULLS LAST, match_minute NULLS LAST, event_id) AS place,
       player_name, match_date, match_minute, location_x, location_y, xg, shot_outcome, shot_technique, shot_body_part,
       match_label
FROM {{shots_with_match}}
WHERE player_name = 'Tavrik Quillmere'
