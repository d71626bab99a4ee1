WITH s AS (
    SELECT s.match_id, s.team, shot_outcome = 'Goal' AS goal, coalesce(match_period = 5, false) AS kick
    FROM shots s LEFT JOIN match_events USING (event_id)
)
SELECT *, CASE WHEN home_score IS NOT NULL AND away_score IS NOT NULL
               THEN home_score = home_shot_goals AND away_score = away_shot_goals END AS agrees
FROM (SELECT match_id, home_score, away_score,
             count(*) FILTER (goal AND NOT kick AND team = home_team) AS home_shot_goals,
             count(*) FILTER (goal AND NOT kick AND team = away_team) AS away_shot_goals,
             count(*) FILTER (goal AND kick) AS shootout_goals,
             count(kick) - count(*) FILTER (team IN (home_team, away_team)) AS unassigned_shots
      FROM match_results LEFT JOIN s USING (match_id)
      GROUP BY ALL)
