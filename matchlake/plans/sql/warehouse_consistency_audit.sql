WITH details AS (
    SELECT 'shots' AS table_name, 'Shot' AS kind, * FROM shots
    UNION ALL BY NAME SELECT 'passes' AS table_name, 'Pass' AS kind, * FROM passes
), compared AS (
    SELECT table_name, event_id, kind, event_type, concat_ws(',',
               if(kind = 'Shot' AND d.location_x IS DISTINCT FROM e.location_x, 'location_x', NULL),
               if(kind = 'Shot' AND d.location_y IS DISTINCT FROM e.location_y, 'location_y', NULL),
               if(d.match_id IS DISTINCT FROM e.match_id, 'match_id', NULL),
               if(d.match_minute IS DISTINCT FROM e.match_minute, 'match_minute', NULL),
               if(d.player_id IS DISTINCT FROM e.player_id, 'player_id', NULL),
               if(d.player_name IS DISTINCT FROM e.player_name, 'player_name', NULL),
               if(d.team IS DISTINCT FROM e.team, 'team', NULL)) AS differences
    FROM details d JOIN match_events e USING (event_id)
)
SELECT table_name, event_id, 'differs' AS problem, differences AS differing_columns FROM compared WHERE differences <> ''
UNION ALL SELECT table_name, event_id, 'wrong_type', NULL FROM compared WHERE event_type IS DISTINCT FROM kind
UNION ALL SELECT table_name, event_id, 'no_event', NULL FROM details ANTI JOIN match_events USING (event_id)
UNION ALL SELECT 'match_events', event_id, 'no_detail', NULL
    FROM match_events e ANTI JOIN details d ON d.event_id = e.event_id AND kind = event_type
    WHERE event_type IN ('Shot', 'Pass')
UNION ALL SELECT 'match_events', event_id, 'no_match', NULL FROM match_events ANTI JOIN match_results USING (match_id)
UNION ALL SELECT 'match_events', event_id, 'unlisted_player', NULL
    FROM match_events ANTI JOIN lineups USING (match_id, player_id)
    WHERE player_id IS NOT NULL AND match_id IN (SELECT match_id FROM lineups)
UNION ALL SELECT 'match_events', event_id, 'other_team', NULL
    FROM match_events e JOIN lineups l USING (match_id, player_id) WHERE e.team <> l.team
