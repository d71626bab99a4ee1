SELECT grouping(team) = 1 AS all_teams, team, count(*) AS total_passes,
       count(*) - count(pass_outcome) AS completed_passes,
       100 * (count(*) - count(pass_outcome)) / nullif(count(*), 0) AS pass_completion_pct
FROM passes
GROUP BY ROLLUP (team)
