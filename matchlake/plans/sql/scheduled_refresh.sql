WITH seen AS (
    SELECT *, if(epoch(landed_at) < epoch(DATE '2025-04-01'), 1, 2) AS seen_in FROM {{deliveries}}
), valid AS (
    SELECT feed, file_path, well_named, min(seen_in) AS valid_in, arg_min(json_text, delivery_id) AS in_run_two,
           arg_min(json_text, delivery_id) FILTER (seen_in = 1) AS in_run_one
    FROM seen WHERE is_array GROUP BY ALL
), listed AS (
    SELECT (entry ->> '$.match_id')::BIGINT AS match_id, min(valid_in) AS wanted_in
    FROM (SELECT valid_in, unnest(json_extract(coalesce(in_run_one, in_run_two), '$[*]')) AS entry
          FROM valid WHERE feed = 'matches' AND well_named)
    WHERE match_id IS NOT NULL GROUP BY ALL
), wanted AS (
    SELECT feed, file_path, NULL AS match_id, min(seen_in) AS wanted_in
    FROM seen WHERE feed = 'matches' AND well_named GROUP BY ALL
    UNION ALL SELECT feed, feed || '/' || match_id || '.json', match_id, wanted_in
    FROM (SELECT *, unnest(['events', 'lineups']) AS feed FROM listed)
), files AS (
    SELECT feed, match_id, wanted_in, greatest(wanted_in, coalesce(valid_in, 9)) AS landed_in,
           if(landed_in = 1, in_run_one, in_run_two) AS content
    FROM wanted LEFT JOIN valid USING (feed, file_path)
), loaded AS (
    SELECT match_id, max(landed_in) AS loaded_in FROM files WHERE match_id IS NOT NULL GROUP BY ALL
), items AS (
    SELECT feed, loaded_in, item ->> '$.type.name' AS kind, (item ->> '$.player.id')::BIGINT AS player_id,
           json_type(item, '$.shot') = 'OBJECT' AS has_shot, json_type(item, '$.pass') = 'OBJECT' AS has_pass,
           json_array_length(item, '$.lineup') AS listed_players
    FROM (SELECT feed, loaded_in, unnest(json_extract(content, '$[*]')) AS item FROM files JOIN loaded USING (match_id))
), events AS (
    FROM items WHERE feed = 'events'
)
SELECT run_no,
       (SELECT count(*) FROM files WHERE landed_in < run_no) AS files_skipped,
       (SELECT count(*) FROM files WHERE landed_in = run_no) AS files_landed,
       (SELECT count(*) FROM files WHERE wanted_in <= run_no AND landed_in > run_no) AS files_waiting,
       (SELECT count(*) FROM loaded WHERE loaded_in <= run_no) AS match_rows,
       (SELECT count(DISTINCT player_id) FROM events WHERE loaded_in <= run_no) AS player_rows,
       (SELECT count(*) FROM events WHERE loaded_in <= run_no) AS event_rows,
       (SELECT count(*) FROM events WHERE loaded_in <= run_no AND kind = 'Shot' AND has_shot) AS shot_rows,
       (SELECT count(*) FROM events WHERE loaded_in <= run_no AND kind = 'Pass' AND has_pass) AS pass_rows,
       (SELECT coalesce(sum(listed_players), 0)::BIGINT FROM items WHERE loaded_in <= run_no AND feed = 'lineups')
           AS lineup_rows
FROM (VALUES (1), (2), (3)) runs (run_no)
