SELECT *, row_number() OVER (ORDER BY press_success_rate_pct DESC, team NULLS LAST) AS place
FROM {{team_pressing_stats}}
