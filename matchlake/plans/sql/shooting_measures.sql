SELECT grouping(team) = 1 AS all_teams, team, coalesce(sum(matches_played), 0)::BIGINT AS player_matches,
       sum(goals) / nullif(sum(matches_played), 0) AS goals_per_match,
       sum(total_xg) / nullif(sum(matches_played), 0) AS xg_per_match,
       coalesce(sum(goals - coalesce(total_xg::DECIMAL(20, 2), 0)), 0)::DOUBLE AS xg_overperformance
FROM {{player_shooting_stats}}
GROUP BY ROLLUP (team)
