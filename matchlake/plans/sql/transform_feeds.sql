WITH e AS (SELECT * FROM {{delivered_events}} WHERE from_first = 1)
SELECT 'matches' AS table_name, count(*) AS row_count, count(DISTINCT match_id) AS distinct_keys,
       count(DISTINCT home_team) AS distinct_teams
FROM {{flatten_matches}}
UNION ALL SELECT 'players', count(DISTINCT player_id), count(DISTINCT player_id), NULL FROM e
UNION ALL SELECT 'events', count(*), count(DISTINCT event_id), count(DISTINCT team) FROM e
UNION ALL SELECT 'shots', count(*), count(DISTINCT event_id), count(DISTINCT team) FROM e WHERE is_shot
UNION ALL SELECT 'passes', count(*), count(DISTINCT event_id), count(DISTINCT team) FROM e WHERE is_pass
UNION ALL SELECT 'lineups', count(*), count(DISTINCT match_id || ':' || player_id), count(DISTINCT team)
FROM {{flatten_lineups}}
