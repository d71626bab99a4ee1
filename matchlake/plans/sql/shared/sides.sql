-- Two rows per match, each with the side's and its opponent's goals and rounded xG.
SELECT side.*,
       (SELECT coalesce(round(sum(xg), 2), 0) FROM shots s WHERE s.match_id = side.match_id AND s.team = side.team)
                   AS xg,
       (SELECT coalesce(round(sum(xg), 2), 0) FROM shots s WHERE s.match_id = side.match_id AND s.team = opponent)
                   AS xg_conceded
FROM (SELECT *, 'home' AS side, home_team AS team, away_team AS opponent, home_score AS goals, away_score AS conceded
      FROM match_results
      UNION ALL
      SELECT *, 'away', away_team, home_team, away_score, home_score FROM match_results) side
