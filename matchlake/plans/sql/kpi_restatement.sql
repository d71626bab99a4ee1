-- Every figure is computed twice in full: from the tables as they are, and with the delivered matches swapped in.
WITH taken AS (
    SELECT path_id AS match_id, max(delivery_id) AS delivery_id FROM {{usable_files}} WHERE feed = 'events' GROUP BY ALL
), fresh AS (
    SELECT match_id, player_id, player_name, team, event_type = 'Pressure' AS is_pressure, is_shot, is_pass,
           xg::DECIMAL(20, 12) AS xg, nullif(item ->> '$.pass.outcome.name', '') AS pass_outcome,
           (item ->> '$.pass.technique.name') = 'Through Ball' AS pass_through_ball
    FROM {{delivered_events}} SEMI JOIN taken USING (delivery_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_id, event_id ORDER BY position) = 1
), stored AS (
    SELECT match_id, team, true AS is_pressure FROM match_events WHERE event_type = 'Pressure'
    UNION ALL BY NAME SELECT *, true AS is_shot FROM shots
    UNION ALL BY NAME SELECT *, true AS is_pass FROM passes
), actions AS (
    SELECT 'old' AS moment, * FROM stored
    UNION ALL BY NAME SELECT 'new' AS moment, * FROM stored ANTI JOIN taken USING (match_id)
    UNION ALL BY NAME SELECT 'new' AS moment, * FROM fresh
), sides AS (
    SELECT moment, match_id, team, round(sum(xg), 2) AS xg FROM actions WHERE is_shot GROUP BY ALL
), figures AS (
    (SELECT moment, 'player_shooting_stats' AS view_name, player_id, player_name, team,
            round(sum(xg), 2)::DOUBLE AS figure
     FROM actions WHERE is_shot GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT moment, 'player_passing_stats' AS view_name, player_id, player_name, team,
            count(*) - count(pass_outcome) AS figure
     FROM actions WHERE is_pass GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT moment, 'top_chance_creators' AS view_name, player_id, player_name, team, count(*) AS figure
     FROM actions WHERE is_pass AND pass_through_ball GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT moment, 'team_pressing_stats' AS view_name, team, count(*) AS figure
     FROM actions WHERE is_pressure GROUP BY ALL)
    UNION ALL BY NAME
    (SELECT moment, 'match_xg_summary' AS view_name, match_id, coalesce(sum(xg), 0)::DOUBLE AS figure
     FROM (SELECT *, unnest([home_team, away_team]) AS team
           FROM (SELECT *, unnest(['old', 'new']) AS moment FROM match_results))
     LEFT JOIN sides USING (moment, match_id, team)
     GROUP BY ALL)
)
SELECT view_name, match_id, player_id, player_name, team,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN min(moment) = 'new' THEN 'added' ELSE 'removed' END AS change,
       max(figure) FILTER (moment = 'old') AS old_value, max(figure) FILTER (moment = 'new') AS new_value
FROM figures
GROUP BY view_name, match_id, player_id, player_name, team
HAVING count(*) = 1 OR old_value IS DISTINCT FROM new_value
