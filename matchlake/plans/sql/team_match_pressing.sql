SELECT match_id, team, count(*) AS pressures, sum(success)::BIGINT AS successful_pressures
FROM {{pressure_success}}
GROUP BY ALL
