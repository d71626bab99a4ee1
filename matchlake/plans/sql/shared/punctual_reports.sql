-- The first reports that were sent within ten minutes of the event, once each.
SELECT DISTINCT * FROM live_events
WHERE revision = 0 AND epoch_us(sent_at) - epoch_us(occurred_at) BETWEEN 0 AND 600000000
