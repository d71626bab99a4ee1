SELECT competition, season, team, matches, n AS total_pressures,
       ((20 * n + matches) // (2 * matches)) / 10 AS avg_pressures_per_match,
       ((2000 * won + n) // (2 * n)) / 10 AS press_success_rate_pct
FROM (SELECT competition, season, team, count(DISTINCT match_id) AS matches, count(*) AS n, sum(success) AS won
      FROM {{pressure_success}} JOIN match_results USING (match_id)
      GROUP BY ALL)
