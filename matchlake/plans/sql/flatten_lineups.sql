SELECT match_id, team,
       (player ->> '$.player_id')::BIGINT AS player_id,
       nullif(player ->> '$.player_name', '') AS player_name,
       (player ->> '$.jersey_number')::INT AS jersey_number,
       nullif(player ->> '$.positions[0].position', '') AS first_position
FROM (SELECT path_id AS match_id, nullif(item ->> '$.team_name', '') AS team,
             unnest(json_extract(item, '$.lineup[*]')) AS player
      FROM {{elements}}
      WHERE feed = 'lineups' AND from_first = 1)
