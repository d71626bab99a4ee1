WITH teams AS (
    SELECT player_id, team, count(DISTINCT match_id) AS games FROM match_events WHERE team IS NOT NULL
    GROUP BY player_id, team
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(DISTINCT match_id) DESC, team) = 1
), names AS (
    SELECT player_id, player_name FROM match_events WHERE player_name IS NOT NULL GROUP BY player_id, player_name
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, player_name) = 1
)
SELECT player_id, player_name, team, coalesce(games, 0) AS team_matches, team_count, name_count
FROM (SELECT player_id, count(DISTINCT team) AS team_count, count(DISTINCT player_name) AS name_count
      FROM match_events WHERE player_id IS NOT NULL GROUP BY ALL)
LEFT JOIN teams USING (player_id) LEFT JOIN names USING (player_id)
