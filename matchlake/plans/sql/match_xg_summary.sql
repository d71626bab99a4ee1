SELECT match_id, match_date, home_team, away_team, xg::DOUBLE AS home_xg, xg_conceded::DOUBLE AS away_xg,
       goals AS home_goals, conceded AS away_goals,
       (goals::BIGINT + conceded - xg - xg_conceded)::DOUBLE AS total_xg_diff
FROM {{sides}}
WHERE side = 'home'
