WITH needed AS (SELECT file_path, feed, match_id FROM {{feed_manifest}}),
     present AS (SELECT file_path, feed, path_id FROM {{deliveries}} WHERE well_named AND feed <> 'matches')
SELECT *, 'missing' AS problem FROM (FROM needed EXCEPT FROM present)
UNION ALL
SELECT *, 'unlisted' FROM (FROM present EXCEPT FROM needed)
