SELECT p.match_id, p.team, count(DISTINCT p.event_id) AS pressures,
       count(DISTINCT p.event_id) FILTER (r.event_id IS NOT NULL) AS successful_pressures
FROM (FROM live_events WHERE revision = 0 AND event_type = 'Pressure') p
LEFT JOIN (FROM live_events WHERE revision = 0 AND event_type = 'Ball Recovery') r
  ON r.match_id = p.match_id AND r.team = p.team AND r.event_index::BIGINT - p.event_index BETWEEN 1 AND 5
GROUP BY ALL
