SELECT competition_id, season_id, match_id, match_date, home_team, away_team, home_score, away_score, competition,
       season
FROM {{listings}}
WHERE from_first = 1
