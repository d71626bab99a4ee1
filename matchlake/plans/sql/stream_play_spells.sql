WITH marked AS (
    SELECT match_id, event_type, epoch_us(occurred_at) AS micros,
           micros - lag(micros) OVER (PARTITION BY match_id ORDER BY micros) > 20000000 AS after_pause
    FROM {{punctual_reports}}
    WHERE match_id IS NOT NULL
)
SELECT match_id, make_timestamp(min(micros)) AS spell_start, make_timestamp(max(micros)) AS spell_end,
       count(*) AS event_count,
       count(*) FILTER (event_type = 'Pass') AS pass_count, count(*) FILTER (event_type = 'Shot') AS shot_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY match_id ORDER BY micros) AS spell FROM marked)
GROUP BY match_id, spell
