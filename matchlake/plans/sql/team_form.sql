SELECT team, match_id, match_date, opponent, row_number() OVER recent AS match_no,
       avg(goals) OVER recent AS avg_goals_for, avg(conceded) OVER recent AS avg_goals_against,
       avg(xg) OVER recent AS avg_xg_for, avg(xg_conceded) OVER recent AS avg_xg_against
FROM {{sides}}
WHERE team <> opponent AND goals IS NOT NULL AND conceded IS NOT NULL AND match_date IS NOT NULL
WINDOW recent AS (PARTITION BY team ORDER BY match_date, match_id ROWS 4 PRECEDING)
