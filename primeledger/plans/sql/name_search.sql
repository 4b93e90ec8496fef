SELECT * FROM {{_profiles}} WHERE contains(lower(player_name), 'an')
