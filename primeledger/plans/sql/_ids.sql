SELECT a.player_id, coalesce(c.modern_player_id::VARCHAR, a.player_id) AS canonical_player_id
FROM (SELECT DISTINCT player_id FROM {{_panel}}) a
LEFT JOIN (SELECT DISTINCT old_player_id, modern_player_id FROM {{_crosswalk}}) c ON a.player_id = c.old_player_id
