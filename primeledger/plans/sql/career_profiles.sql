SELECT * FROM {{_profiles}} ORDER BY peak_z DESC NULLS LAST, player_id
