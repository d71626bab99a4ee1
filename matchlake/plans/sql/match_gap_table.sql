SELECT * EXCLUDE (total_xg_diff, place), total_xg_diff AS xg_diff,
       row_number() OVER (ORDER BY abs(total_xg_diff) DESC NULLS LAST, match_id) AS gap_place, place AS date_place
FROM {{matches_by_date}}
