SELECT slug, name, season, team,
       player_efficiency_rating, true_shooting_percentage, usage_percentage, offensive_win_shares,
       defensive_win_shares, win_shares, win_shares_per_48_minutes, offensive_box_plus_minus,
       defensive_box_plus_minus, box_plus_minus, value_over_replacement_player,
       TRY_CAST(player_efficiency_rating::VARCHAR AS DECIMAL(6,2)) AS per,
       TRY_CAST(true_shooting_percentage::VARCHAR AS DECIMAL(5,3)) AS ts_pct,
       TRY_CAST(usage_percentage::VARCHAR AS DECIMAL(5,3)) AS usg_pct,
       TRY_CAST(offensive_win_shares::VARCHAR AS DECIMAL(6,2)) AS ows,
       TRY_CAST(defensive_win_shares::VARCHAR AS DECIMAL(6,2)) AS dws,
       TRY_CAST(win_shares::VARCHAR AS DECIMAL(6,2)) AS ws,
       TRY_CAST(win_shares_per_48_minutes::VARCHAR AS DECIMAL(6,3)) AS ws_per_48,
       TRY_CAST(offensive_box_plus_minus::VARCHAR AS DECIMAL(6,2)) AS obpm,
       TRY_CAST(defensive_box_plus_minus::VARCHAR AS DECIMAL(6,2)) AS dbpm,
       TRY_CAST(box_plus_minus::VARCHAR AS DECIMAL(6,2)) AS bpm,
       TRY_CAST(value_over_replacement_player::VARCHAR AS DECIMAL(6,2)) AS vorp
FROM {{_adv}}
