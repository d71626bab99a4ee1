SELECT DISTINCT match_id, feed, feed || '/' || match_id || '.json' AS file_path
FROM (SELECT match_id, unnest(['events', 'lineups']) AS feed FROM {{flatten_matches}} WHERE match_id IS NOT NULL)
