SELECT u.player_id, u.player_name, u.season, p.peak_z, w.winning_z, e.era_score, m.canonical_player_id
FROM {{_panel}} u
LEFT JOIN {{_peak}} p ON u.player_id = p.player_id AND u.season = p.season
LEFT JOIN {{_winning}} w ON u.player_id = w.player_id AND u.season = w.season
LEFT JOIN {{_era}} e ON u.player_id = e.player_id AND u.season = e.season
LEFT JOIN {{_ids}} m ON u.player_id = m.player_id
