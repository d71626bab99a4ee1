SELECT p.event_id, p.match_id, p.team, p.event_index AS press_index, least(count(r.event_id), 1)::INT AS success
FROM (FROM match_events WHERE event_type = 'Pressure') p
LEFT JOIN (FROM match_events WHERE event_type = 'Ball Recovery') r
  ON r.match_id = p.match_id AND r.team = p.team AND r.event_index::BIGINT - p.event_index BETWEEN 1 AND 5
GROUP BY ALL
