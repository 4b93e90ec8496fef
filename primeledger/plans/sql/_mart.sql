SELECT r.player_id, r.player_name, r.season, r.peak_z, r.winning_z, r.era_score, l.longevity_z
FROM {{_rows}} r LEFT JOIN {{_longevity}} l ON r.canonical_player_id = l.player_id
