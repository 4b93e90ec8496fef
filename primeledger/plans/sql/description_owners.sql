SELECT l.player_id, coalesce(p.player_name, 'unknown id') AS player_name, p.player_id IS NOT NULL AS has_career FROM {{_latest}} l LEFT JOIN {{_profiles}} p ON l.player_id = p.player_id
