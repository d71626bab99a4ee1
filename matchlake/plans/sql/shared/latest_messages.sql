-- Each live event in its highest revision.
SELECT * FROM live_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY revision DESC) = 1
