WITH batches AS (
    SELECT batch_id,
           CASE WHEN NOT list_has_all(list(DISTINCT file_name),
                     ['matches.csv', 'players.csv', 'events.csv', 'shots.csv', 'passes.csv', 'lineups.csv'])
                     THEN 'missing_file'
                WHEN batch_id IN (SELECT batch_id FROM {{staged_records}} WHERE NOT is_good) THEN 'bad_record'
                WHEN batch_id IN (SELECT batch_id FROM {{primary_key_violations}}) THEN 'bad_key'
                WHEN batch_id IN (SELECT batch_id FROM {{foreign_key_violations}}) THEN 'orphan'
                ELSE 'loaded' END AS status
    FROM staged_lines
    GROUP BY batch_id
)
SELECT b.batch_id, status,
       count(*) FILTER (file_name = 'matches.csv') AS match_rows,
       count(*) FILTER (file_name = 'players.csv') AS player_rows,
       count(*) FILTER (file_name = 'events.csv') AS event_rows, count(*) FILTER (file_name = 'shots.csv') AS shot_rows,
       count(*) FILTER (file_name = 'passes.csv') AS pass_rows,
       count(*) FILTER (file_name = 'lineups.csv') AS lineup_rows
FROM batches b LEFT JOIN staged_lines l ON l.batch_id = b.batch_id AND line_no > 1 AND status = 'loaded'
GROUP BY ALL
