-- Division is by integers throughout: (2 * a + b) // (2 * b) rounds a / b half up, exactly.
WITH totals AS (
    SELECT player_id, player_name, team, count(DISTINCT match_id) AS games, count(*) AS n,
           count(CASE shot_outcome WHEN 'Saved' THEN 1 END) AS saved,
           count(CASE shot_outcome WHEN 'Goal' THEN 1 END) AS scored,
           sum(xg) AS xg
    FROM shots
    GROUP BY ALL
)
SELECT player_id, player_name, team, games AS matches_played, n AS total_shots, saved + scored AS shots_on_target,
       scored AS goals, round(xg, 2)::DOUBLE AS total_xg,
       sign(xg) * ((floor(2000 * abs(xg))::BIGINT + n) // (2 * n)) / 1000 AS xg_per_shot,
       (scored - round(xg, 2))::DOUBLE AS goals_minus_xg,
       ((200 * n + games) // nullif(2 * games, 0)) / 100 AS shots_per_match
FROM totals
