SELECT sent_date, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (revision > 0) AS corrections, count(*) FILTER (revision = 0) AS first_reports,
       count(*) FILTER (revision = 0 AND delay > 600) AS late,
       count(*) FILTER (revision = 0 AND delay IS NULL) AS untimed,
       max(delay) FILTER (revision = 0) AS max_delay_seconds
FROM (SELECT event_id, revision, make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
             (epoch_us(sent_at) - epoch_us(occurred_at)) / 1e6 AS delay, count(*) AS copies
      FROM live_events
      GROUP BY ALL)
GROUP BY sent_date
