SELECT team, matches, n AS total_pressures, ((20 * n + outings) // (2 * outings)) / 10 AS avg_pressures_per_match,
       ((2000 * won + n) // (2 * n)) / 10 AS press_success_rate_pct
FROM (SELECT team, count(DISTINCT match_id) AS matches, count(DISTINCT [match_id]) AS outings, count(*) AS n,
             sum(success) AS won
      FROM {{pressure_success}}
      GROUP BY ALL)
