SELECT player_id, player_name, team
FROM match_events
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY match_id NULLS LAST, event_index NULLS LAST, event_id) = 1
