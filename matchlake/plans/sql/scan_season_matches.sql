SELECT match_id, home_team, away_team,
       'events/' || match_id || '.json' AS events_path, 'lineups/' || match_id || '.json' AS lineups_path
FROM {{listings}}
WHERE file_path = 'matches/43/3.json' AND from_first = 1 AND match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY position) = 1
