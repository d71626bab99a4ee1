SELECT match_id, team, count(*) AS shot_count,
       count(*) FILTER (shot_detail.outcome IN ('Goal', 'Saved')) AS shots_on_target,
       count(*) FILTER (shot_detail.outcome = 'Goal') AS goals, coalesce(round(sum(shot_detail.xg), 2), 0)::DOUBLE AS xg
FROM {{latest_messages}}
WHERE event_type = 'Shot' AND shot_detail IS NOT NULL
GROUP BY ALL
