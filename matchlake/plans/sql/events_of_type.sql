SELECT event_id, match_id, team, event_index, event_type FROM match_events WHERE event_type = 'Pressure'
