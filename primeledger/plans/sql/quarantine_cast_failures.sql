SELECT slug, name, season, c.column_name, c.raw_value FROM {{_staged_all}},
  LATERAL (VALUES
    ('player_efficiency_rating', player_efficiency_rating, per IS NULL),
    ('true_shooting_percentage', true_shooting_percentage, ts_pct IS NULL),
    ('usage_percentage', usage_percentage, usg_pct IS NULL),
    ('offensive_win_shares', offensive_win_shares, ows IS NULL),
    ('defensive_win_shares', defensive_win_shares, dws IS NULL),
    ('win_shares', win_shares, ws IS NULL),
    ('win_shares_per_48_minutes', win_shares_per_48_minutes, ws_per_48 IS NULL),
    ('offensive_box_plus_minus', offensive_box_plus_minus, obpm IS NULL),
    ('defensive_box_plus_minus', defensive_box_plus_minus, dbpm IS NULL),
    ('box_plus_minus', box_plus_minus, bpm IS NULL),
    ('value_over_replacement_player', value_over_replacement_player, vorp IS NULL)
  ) c(column_name, raw_value, failed)
WHERE c.raw_value IS NOT NULL AND c.failed
