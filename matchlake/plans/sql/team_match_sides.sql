SELECT match_id, side, team, xg::DOUBLE AS xg, goals FROM {{sides}}
