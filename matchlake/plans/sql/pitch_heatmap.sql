SELECT team, event_type, least(floor(location_x)::INT // 10, 11) AS zone_x,
       least(floor(location_y)::INT // 10, 7) AS zone_y,
       count(*) AS event_count, count(*) / sum(count(*)) OVER (PARTITION BY team, event_type) AS share
FROM match_events
WHERE location_x BETWEEN 0 AND 120 AND location_y BETWEEN 0 AND 80
GROUP BY team, event_type, zone_x, zone_y
