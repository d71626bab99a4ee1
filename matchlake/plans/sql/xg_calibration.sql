SELECT shot_body_part, least(floor(10 * xg), 9)::INT AS band, count(*) AS shot_count, sum(goal)::BIGINT AS goals,
       avg(xg) AS mean_xg, avg(goal) AS goal_rate, avg(pow(xg - goal, 2)) AS brier
FROM (SELECT *, (shot_outcome = 'Goal')::INT AS goal FROM shots WHERE xg BETWEEN 0 AND 1 AND shot_outcome IS NOT NULL)
GROUP BY ALL
