WITH marked AS (
    SELECT *, coalesce(team <> lag(team) OVER play OR match_period <> lag(match_period) OVER play
                       OR lag(event_type) OVER play = 'Shot', true) AS starts
    FROM match_events
    WHERE event_type IN ('Pass', 'Carry', 'Dribble', 'Ball Recovery', 'Shot')
      AND match_id IS NOT NULL AND match_period IS NOT NULL AND event_index IS NOT NULL AND team IS NOT NULL
    WINDOW play AS (PARTITION BY match_id ORDER BY event_index, event_id)
)
SELECT match_id, possession_no, team, match_period, min(event_index) AS first_index, max(event_index) AS last_index,
       count(*) AS actions, count(*) FILTER (event_type = 'Pass') AS pass_count,
       bool_or(event_type = 'Shot') AS ends_in_shot,
       (max(xg) FILTER (event_type = 'Shot'))::DOUBLE AS xg
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY match_id ORDER BY event_index, event_id) AS possession_no
      FROM marked)
LEFT JOIN (SELECT event_id, xg FROM shots) USING (event_id)
GROUP BY ALL
