-- The entries of all usable match lists.
SELECT file_path, delivery_id, landed_at, from_first, from_last, position,
       split_part(file_path, '/', 2)::BIGINT AS competition_id,
       path_id AS season_id,
       (item ->> '$.match_id')::BIGINT AS match_id,
       CASE WHEN regexp_full_match(item ->> '$.match_date', '\d{4}-\d\d-\d\d')
            THEN try_cast(item ->> '$.match_date' AS DATE) END AS match_date,
       nullif(item ->> '$.home_team.home_team_name', '') AS home_team,
       nullif(item ->> '$.away_team.away_team_name', '') AS away_team,
       (item ->> '$.home_score')::INT AS home_score,
       (item ->> '$.away_score')::INT AS away_score,
       nullif(item ->> '$.competition.competition_name', '') AS competition,
       nullif(item ->> '$.season.season_name', '') AS season
FROM {{elements}}
WHERE feed = 'matches'
