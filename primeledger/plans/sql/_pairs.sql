SELECT m.player_id::BIGINT AS modern_player_id, o.player_id AS old_player_id, m.player_name AS name_modern,
       o.player_name AS name_old, m.year AS year_modern, o.year AS year_old, m.name_key
FROM {{_boundary}} m JOIN {{_boundary}} o ON m.name_key = o.name_key
WHERE m.side = 'modern' AND o.side = 'old'
