WITH best AS (
  SELECT old_player_id, arg_min(modern_player_id, (-match_probability, modern_player_id)) AS modern_player_id
  FROM {{_crosswalk}} GROUP BY old_player_id
)
SELECT a.player_id, coalesce(b.modern_player_id::VARCHAR, a.player_id) AS canonical_player_id
FROM (SELECT DISTINCT player_id FROM {{_panel}}) a LEFT JOIN best b ON a.player_id = b.old_player_id
