SELECT player_id, player_name, team, matches_played, total_shots, shots_on_target, goals,
       double(round(xg, 2)) AS total_xg,
       double(round(xg / CAST(total_shots AS decimal(19, 0)), 3)) AS xg_per_shot,
       double(goals - round(xg, 2)) AS goals_minus_xg,
       double(round(try_divide(CAST(total_shots AS decimal(19, 0)), matches_played), 2)) AS shots_per_match
FROM (
    SELECT player_id, player_name, team,
           count(DISTINCT match_id) AS matches_played,
           count(*) AS total_shots,
           count_if(shot_outcome IN ('Saved', 'Goal')) AS shots_on_target,
           count_if(shot_outcome = 'Goal') AS goals,
           sum(xg) AS xg
    FROM {database}.shots
    GROUP BY ALL
)
