WITH links AS (
    SELECT 'events' AS table_name, event_id AS key, match_id, NULL AS event_id FROM match_events
    UNION ALL SELECT 'shots', event_id, match_id, event_id FROM shots
    UNION ALL SELECT 'passes', event_id, match_id, event_id FROM passes
    UNION ALL SELECT 'lineups', match_id || ':' || player_id, match_id, NULL FROM lineups
    UNION ALL SELECT 'matches', match_id::VARCHAR, NULL, NULL FROM match_results
    UNION ALL SELECT 'players', player_id::VARCHAR, NULL, NULL FROM {{distinct_players}}
), judged AS (
    SELECT table_name, key IS NULL OR count(*) OVER (PARTITION BY table_name, key) > 1 AS bad_key,
           match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM match_results) AS no_match,
           event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM match_events) AS no_event
    FROM links
)
SELECT *, sum(bad_keys + broken_links) OVER () = 0 AS published
FROM (SELECT table_name, count(bad_key) AS row_count, count(*) FILTER (bad_key) AS bad_keys,
             count(*) FILTER (no_match) + count(*) FILTER (no_event) AS broken_links
      FROM (SELECT unnest(['matches', 'players', 'events', 'shots', 'passes', 'lineups']) AS table_name)
      LEFT JOIN judged USING (table_name)
      GROUP BY table_name)
