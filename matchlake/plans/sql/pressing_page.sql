SELECT * EXCLUDE (matches, place), place AS intensity_place,
       row_number() OVER (ORDER BY press_success_rate_pct DESC, team NULLS LAST) AS success_place
FROM {{pressing_intensity_ranking}}
