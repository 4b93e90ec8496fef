SELECT * FROM {{_crosswalk}} ORDER BY match_probability DESC, old_player_id, modern_player_id, name_old, name_modern
