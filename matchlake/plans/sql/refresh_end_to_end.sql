WITH m AS (
    SELECT * FROM {{listings}} WHERE from_first = 1 AND match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY delivery_id, position) = 1
), e AS (
    SELECT match_id, team, is_shot, is_pass, (item ->> '$.shot.xg')::DECIMAL(20, 12) AS xg
    FROM {{delivered_events}}
    WHERE from_first = 1 AND event_id IS NOT NULL AND match_id IN (SELECT match_id FROM m)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY delivery_id, position) = 1
), l AS (
    SELECT match_id, count(DISTINCT player_id) AS listed FROM {{flatten_lineups}} GROUP BY ALL
), totals AS (
    SELECT m.match_id, home_team, away_team, home_score::BIGINT + away_score AS goals,
           count(e.match_id) AS event_rows, count(*) FILTER (is_shot) AS shot_rows,
           count(*) FILTER (is_pass) AS pass_rows, coalesce(listed, 0) AS lineup_rows,
           coalesce(round(sum(xg) FILTER (is_shot AND team = home_team), 2), 0) AS home,
           coalesce(round(sum(xg) FILTER (is_shot AND team = away_team), 2), 0) AS away
    FROM m LEFT JOIN e ON e.match_id = m.match_id LEFT JOIN l ON l.match_id = m.match_id
    GROUP BY ALL
)
SELECT * EXCLUDE (goals, home, away), home::DOUBLE AS home_xg, away::DOUBLE AS away_xg,
       (goals - home - away)::DOUBLE AS total_xg_diff
FROM totals
