SELECT match_id, team, make_timestamp((epoch_us(occurred_at) // 300000000 - back) * 300000000) AS window_start,
       count(*) AS event_count, count(*) FILTER (event_type = 'Pass') AS pass_count,
       count(*) FILTER (event_type = 'Pressure') AS pressures, count(*) FILTER (event_type = 'Shot') AS shot_count,
       coalesce(sum(shot_detail.xg) FILTER (event_type = 'Shot'), 0)::DOUBLE AS xg
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {{punctual_reports}} WHERE match_id IS NOT NULL AND team IS NOT NULL)
GROUP BY ALL
