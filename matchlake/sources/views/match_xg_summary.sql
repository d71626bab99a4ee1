WITH teams AS (
    SELECT match_id, team, round(sum(xg), 2) AS xg FROM {database}.shots GROUP BY ALL
), sides AS (
    SELECT match_id, match_date, home_team, away_team, home_score, away_score,
           zeroifnull(max(xg) FILTER (WHERE team = home_team)) AS home,
           zeroifnull(max(xg) FILTER (WHERE team = away_team)) AS away
    FROM {database}.matches LEFT JOIN teams USING (match_id)
    GROUP BY ALL
)
SELECT match_id, match_date, home_team, away_team, double(home) AS home_xg, double(away) AS away_xg,
       home_score AS home_goals, away_score AS away_goals,
       double(bigint(home_score) + away_score - (home + away)) AS total_xg_diff
FROM sides
