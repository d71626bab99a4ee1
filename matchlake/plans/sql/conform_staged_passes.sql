SELECT batch_id, line_no, cells[1] AS event_id, split_part(cells[2], '.', 1)::BIGINT AS match_id, cells[3] AS team,
       split_part(cells[4], '.', 1)::BIGINT AS player_id, cells[5] AS player_name,
       split_part(cells[6], '.', 1)::INT AS match_minute, cells[7]::DOUBLE AS pass_length,
       cells[8]::DOUBLE AS pass_angle,
       cells[9] AS pass_recipient, cells[10] AS pass_outcome, cells[11] = 'True' AS pass_through_ball,
       cells[12] = 'True' AS pass_switch
FROM {{staged_records}}
WHERE table_name = 'passes' AND is_good
