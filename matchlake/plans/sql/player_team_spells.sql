WITH listed AS (
    SELECT player_id, team, match_date, row_number() OVER (PARTITION BY player_id ORDER BY match_date, match_id) AS nth,
           row_number() OVER (PARTITION BY player_id, team ORDER BY match_date, match_id) AS nth_for_team
    FROM lineups JOIN match_results USING (match_id)
    WHERE team IS NOT NULL AND match_date IS NOT NULL
)
SELECT player_id, row_number() OVER career AS spell_no, team, count(*) AS match_count, min(match_date) AS valid_from,
       lead(min(match_date)) OVER career AS valid_to
FROM listed
GROUP BY player_id, team, nth - nth_for_team
WINDOW career AS (PARTITION BY player_id ORDER BY min(nth))
