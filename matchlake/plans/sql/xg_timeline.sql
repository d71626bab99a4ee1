SELECT match_id, team, m.match_minute, count(*) FILTER (s.match_minute = m.match_minute) AS shot_count,
       coalesce(sum(xg) FILTER (s.match_minute = m.match_minute), 0)::DOUBLE AS minute_xg,
       coalesce(sum(xg), 0)::DOUBLE AS running_xg, count(*) FILTER (shot_outcome = 'Goal') AS running_goals
FROM (SELECT DISTINCT match_id, team, match_minute FROM shots) m JOIN shots s USING (match_id, team)
WHERE s.match_minute <= m.match_minute
GROUP BY ALL
