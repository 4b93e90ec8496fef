-- staged advanced rows: every metric fits its decimal type
SELECT slug, name AS player_name, {{@name_key:name}} AS player_name_key, season, team,
       per, ts_pct, usg_pct, ws AS win_shares, ws_per_48, bpm, vorp
FROM {{_staged_all}}
WHERE (player_efficiency_rating IS NULL OR per IS NOT NULL)
  AND (true_shooting_percentage IS NULL OR ts_pct IS NOT NULL)
  AND (usage_percentage IS NULL OR usg_pct IS NOT NULL)
  AND (offensive_win_shares IS NULL OR ows IS NOT NULL)
  AND (defensive_win_shares IS NULL OR dws IS NOT NULL)
  AND (win_shares IS NULL OR ws IS NOT NULL)
  AND (win_shares_per_48_minutes IS NULL OR ws_per_48 IS NOT NULL)
  AND (offensive_box_plus_minus IS NULL OR obpm IS NOT NULL)
  AND (defensive_box_plus_minus IS NULL OR dbpm IS NOT NULL)
  AND (box_plus_minus IS NULL OR bpm IS NOT NULL)
  AND (value_over_replacement_player IS NULL OR vorp IS NOT NULL)
