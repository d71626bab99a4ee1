SELECT *, row_number() OVER (ORDER BY avg_pressures_per_match DESC, team NULLS LAST) AS place
FROM {{team_pressing_stats}}
