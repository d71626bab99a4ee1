SELECT * EXCLUDE (team_filter, top_place) FROM {{shooting_page}} WHERE team_filter IS NULL
