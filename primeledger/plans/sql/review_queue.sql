SELECT * FROM {{_crosswalk}} WHERE match_probability < 0.80 ORDER BY match_probability, old_player_id, modern_player_id
