SELECT *, row_number() OVER (PARTITION BY competition, season
                             ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC, team) AS place
FROM (SELECT competition, season, team, count(*) AS played, count(*) FILTER (goals > conceded) AS won,
             count(*) FILTER (goals = conceded) AS drawn, count(*) FILTER (goals < conceded) AS lost,
             sum(goals)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points,
             sum(xg)::DOUBLE AS xg_for, sum(xg_conceded)::DOUBLE AS xg_against
      FROM {{sides}}
      WHERE team <> opponent AND goals IS NOT NULL AND conceded IS NOT NULL
      GROUP BY competition, season, team)
