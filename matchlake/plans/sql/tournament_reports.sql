WITH passers AS (
    SELECT competition, season, player_id, player_name, team, count(*) AS n, count(*) - count(pass_outcome) AS arrived,
           count(*) FILTER (pass_through_ball) AS through_balls
    FROM passes JOIN match_results USING (match_id)
    GROUP BY ALL
), entrants AS (
    (SELECT 'shooters' AS board, competition, season, player_id, player_name, team, round(sum(xg), 2)::DOUBLE AS score
     FROM shots JOIN match_results USING (match_id) GROUP BY ALL)
    UNION ALL BY NAME SELECT 'passers' AS board, *, ((2000 * arrived + n) // (2 * n)) / 10 AS score FROM passers WHERE n >= 50
    UNION ALL BY NAME SELECT 'creators' AS board, *, through_balls AS score FROM passers WHERE through_balls > 0
    UNION ALL BY NAME
    (SELECT 'pressing' AS board, competition, season, team,
            ((20 * count(*) + count(DISTINCT match_id)) // (2 * count(DISTINCT match_id))) / 10 AS score
     FROM match_events JOIN match_results USING (match_id) WHERE event_type = 'Pressure' GROUP BY ALL)
    UNION ALL BY NAME SELECT 'gaps' AS board, competition, season, match_id, abs(total_xg_diff) AS score
    FROM {{match_xg_summary}} JOIN match_results USING (match_id)
)
SELECT competition, season, board,
       row_number() OVER (PARTITION BY competition, season, board
                          ORDER BY score DESC NULLS FIRST, match_id, player_id, player_name, team) AS place,
       match_id, player_id, player_name, team, score
FROM entrants
QUALIFY place <= 10 OR board IN ('creators', 'pressing')
