SELECT event_id, match_id, team, player_id, player_name, match_minute,
       (item ->> '$.pass.length')::DOUBLE AS pass_length,
       (item ->> '$.pass.angle')::DOUBLE AS pass_angle,
       nullif(item ->> '$.pass.recipient.name', '') AS pass_recipient,
       nullif(item ->> '$.pass.outcome.name', '') AS pass_outcome,
       (item ->> '$.pass.technique.name') IS NOT DISTINCT FROM 'Through Ball' AS pass_through_ball,
       (item ->> '$.pass.switch') IS NOT DISTINCT FROM 'true' AS pass_switch
FROM {{delivered_events}}
WHERE from_first = 1 AND is_pass
