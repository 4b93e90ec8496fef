SELECT side, player_id, player_name, year, name_key FROM {{_boundary}}
