SELECT match_id, count(*) AS event_rows, count(*) - count(event_index) AS null_indexes,
       count(event_index) - count(DISTINCT event_index) AS repeated_indexes,
       greatest(max(event_index), 0) - count(DISTINCT event_index) FILTER (event_index > 0) AS skipped_indexes,
       count(*) FILTER (location_x < 0 OR location_x > 120 OR location_y < 0 OR location_y > 80) AS off_pitch,
       count(*) - count(event_type) AS untyped, count(DISTINCT team) AS team_names
FROM match_events
GROUP BY match_id
