WITH e AS (
    SELECT *, try_cast(clock[1:2] AS INT) * 3600000 + try_cast(clock[4:5] AS INT) * 60000
              + try_cast(clock[7:8] || clock[10:12] AS INT) AS millis
    FROM match_events
    WHERE regexp_full_match(clock, '\d\d:\d\d:\d\d\.\d{3}')
      AND match_id IS NOT NULL AND team IS NOT NULL AND match_period IS NOT NULL AND event_index IS NOT NULL
), judged AS (
    SELECT p.event_id, p.team,
           bool_or(r.match_period = p.match_period AND r.millis - p.millis BETWEEN 0 AND 5000) AS in_time,
           bool_or(r.event_index::BIGINT - p.event_index <= 5) AS in_sequence
    FROM (FROM e WHERE event_type = 'Pressure') p
    LEFT JOIN (FROM e WHERE event_type = 'Ball Recovery') r
      ON r.match_id = p.match_id AND r.team = p.team AND r.event_index > p.event_index
    GROUP BY ALL
)
SELECT team, count(*) AS pressures, count(*) FILTER (in_time) AS timed_successes,
       count(*) FILTER (in_sequence) AS index_successes,
       count(*) FILTER (in_time AND in_sequence) AS both_successes,
       ((2000 * timed_successes + pressures) // (2 * pressures)) / 10 AS timed_rate_pct
FROM judged
GROUP BY team
