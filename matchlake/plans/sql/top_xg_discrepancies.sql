SELECT row_number() OVER (ORDER BY abs(total_xg_diff) DESC NULLS FIRST, match_id) AS place, *
FROM {{match_xg_summary}}
QUALIFY place <= 10
