SELECT lookup, key_value, count(*) AS row_count, min(event_id) AS first_event_id
FROM (SELECT 'events_by_type' AS lookup, event_type AS key_value, event_id FROM match_events
      UNION ALL SELECT 'events_by_match', match_id::VARCHAR, event_id FROM match_events
      UNION ALL SELECT 'shots_by_player', player_id::VARCHAR, event_id FROM shots
      UNION ALL SELECT 'passes_by_player', player_id::VARCHAR, event_id FROM passes)
GROUP BY ALL
