WITH passages AS (
    SELECT list(event_type) OVER (PARTITION BY match_id, match_period ORDER BY event_index, event_id ROWS 4 PRECEDING)
               AS types
    FROM match_events
    WHERE match_id IS NOT NULL AND match_period IS NOT NULL AND event_index IS NOT NULL AND event_type IS NOT NULL
)
SELECT array_to_string(types, ' > ') AS pattern, count(*) AS occurrences,
       (sum(count(*)) OVER ())::BIGINT AS total_passages
FROM passages
WHERE len(types) = 5
GROUP BY pattern
QUALIFY occurrences >= 0.002 * total_passages
