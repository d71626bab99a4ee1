SELECT 'player_shooting_stats' AS view_name, count(DISTINCT (player_id, player_name, team)) AS row_count,
       count(*) FILTER (shot_outcome = 'Goal') AS total
FROM shots
UNION ALL
SELECT 'player_passing_stats', count(DISTINCT (player_id, player_name, team)), count(*) - count(pass_outcome)
FROM passes
UNION ALL
SELECT 'team_pressing_stats', count(DISTINCT [team]), count(*) FROM match_events WHERE event_type = 'Pressure'
UNION ALL
SELECT 'match_xg_summary', count(*), (coalesce(sum(home_score), 0) + coalesce(sum(away_score), 0))::BIGINT
FROM match_results
UNION ALL
SELECT 'top_chance_creators', count(DISTINCT (player_id, player_name, team)), count(*) FROM passes
WHERE pass_through_ball
