WITH p AS (SELECT * FROM {{player_passing_stats}}),
filtered AS (SELECT team AS team_filter, * FROM p WHERE team IS NOT NULL UNION ALL SELECT NULL, * FROM p),
entrants AS (
    SELECT *, 'completion' AS board, completion_rate_pct AS score, 20 AS places FROM filtered WHERE total_passes >= 50
    UNION ALL SELECT *, 'through_balls', through_balls, 15 FROM filtered
    UNION ALL SELECT *, 'switches', switches, 15 FROM filtered
    UNION ALL SELECT *, 'creators', through_balls, NULL FROM filtered WHERE through_balls > 0
)
SELECT team_filter, board,
       row_number() OVER (PARTITION BY team_filter, board ORDER BY score DESC, player_id, player_name, team) AS place,
       player_id, player_name, team, total_passes, score
FROM entrants
QUALIFY places IS NULL OR place <= places
