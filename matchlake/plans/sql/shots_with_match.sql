SELECT match_id, s.* EXCLUDE (match_id) REPLACE (location_x::DOUBLE AS location_x, location_y::DOUBLE AS location_y,
       xg::DOUBLE AS xg),
       match_date, format('{} vs {}', home_team, away_team) AS match_label
FROM shots s JOIN match_results USING (match_id)
