SELECT match_id, team, count(*) AS shot_count, round(sum(xg), 2)::DOUBLE AS xg FROM shots GROUP BY ALL
