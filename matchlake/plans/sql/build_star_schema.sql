WITH facts AS (
    SELECT match_id, team, player_id, bool_or(kind = 'lineup') AS listed,
           count(*) FILTER (kind = 'event') AS event_count, count(*) FILTER (kind = 'shot') AS shot_count,
           count(*) FILTER (shot_outcome = 'Goal') AS goals, coalesce(sum(xg), 0)::DOUBLE AS xg,
           count(*) FILTER (kind = 'pass') AS pass_count,
           count(*) FILTER (kind = 'pass' AND pass_outcome IS NULL) AS completed_passes,
           count(*) FILTER (event_type = 'Pressure') AS pressures
    FROM (SELECT 'event' AS kind, * FROM match_events
          UNION ALL BY NAME SELECT 'shot' AS kind, * FROM shots
          UNION ALL BY NAME SELECT 'pass' AS kind, * FROM passes
          UNION ALL BY NAME SELECT 'lineup' AS kind, * FROM lineups)
    GROUP BY ALL
)
SELECT match_id, team, player_id, dense_rank() OVER (ORDER BY team NULLS FIRST) AS team_key, player_name,
       match_date, competition, season,
       CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS side,
       CASE team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent,
       listed, event_count, shot_count, goals, xg, pass_count, completed_passes, pressures
FROM facts
LEFT JOIN match_results USING (match_id)
LEFT JOIN (SELECT player_id, player_name FROM {{distinct_players}}) USING (player_id)
