SELECT p.player_id, p.player_name, l.text AS description FROM {{_profiles}} p LEFT JOIN {{_latest}} l ON p.player_id = l.player_id
