SELECT *, row_number() OVER (ORDER BY xg DESC, team) AS place
FROM (SELECT team, count(*) AS sides, sum(xg)::DOUBLE AS xg, coalesce(sum(goals), 0)::BIGINT AS goals
      FROM {{sides}}
      WHERE team IS NOT NULL
      GROUP BY team)
