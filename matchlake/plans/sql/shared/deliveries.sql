-- Every delivery, with whether its name and its text are usable.
SELECT *,
       regexp_full_match(file_path, feed || repeat('/[0-9]{1,18}', if(feed = 'matches', 2, 1)) || '\.json')
           AS well_named,
       coalesce(CASE WHEN json_valid(json_text) THEN json_type(json_text) = 'ARRAY' END, false) AS is_array,
       try_cast(regexp_extract(file_path, '([0-9]+)\.json$', 1) AS BIGINT) AS path_id
FROM (SELECT 'matches' AS feed, * FROM match_files
      UNION ALL SELECT 'events', * FROM event_files
      UNION ALL SELECT 'lineups', * FROM lineup_files)
