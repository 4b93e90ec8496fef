SELECT c.player_id, c.player_name, c.prime_span_start, c.prime_span_end, c.prime_season_count, c.peak_z,
       c.winning_z, c.era_score, l.longevity_z
FROM {{_careers}} c JOIN {{_longevity}} l ON c.player_id = l.player_id
