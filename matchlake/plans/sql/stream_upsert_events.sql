SELECT event_id, if(event_id IN (SELECT event_id FROM match_events), 'updated', 'inserted') AS change, revision,
       match_id, event_index, event_type, team, player_id, coords[1]::DOUBLE AS location_x,
       coords[2]::DOUBLE AS location_y
FROM {{latest_messages}}
UNION ALL
SELECT event_id, 'kept', NULL, match_id, event_index, event_type, team, player_id, location_x, location_y
FROM match_events ANTI JOIN live_events USING (event_id)
