WITH spots AS (
    SELECT match_id, team, bigint(event_index) - back AS press_index,
           count_if(back = 0) AS pressures, max(back) > 0 AS rewarded
    FROM {database}.events
    LATERAL VIEW explode(if(event_type = 'Pressure', array(0), sequence(1, 5))) AS back
    WHERE event_type = 'Pressure'
       OR event_type = 'Ball Recovery' AND match_id IS NOT NULL AND team IS NOT NULL AND event_index IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT match_id, team, sum(pressures) AS pressures, sum(if(rewarded, pressures, 0)) AS successes
    FROM spots
    WHERE pressures > 0
    GROUP BY ALL
)
SELECT team, count(match_id) AS matches, sum(pressures) AS total_pressures,
       double(round(CAST(sum(pressures) AS decimal(19, 0)) / count(*), 1)) AS avg_pressures_per_match,
       double(round(CAST(100 * sum(successes) AS decimal(19, 0)) / sum(pressures), 1)) AS press_success_rate_pct
FROM sides
GROUP BY team
