SELECT * FROM (
  SELECT 'old' AS side, old_player_id AS player_id, count(DISTINCT modern_player_id) AS links,
         max(match_probability) AS max_probability, min(match_probability) AS min_probability
  FROM {{_crosswalk}} GROUP BY old_player_id
  UNION ALL
  SELECT 'modern', modern_player_id::VARCHAR, count(DISTINCT old_player_id), max(match_probability),
         min(match_probability)
  FROM {{_crosswalk}} GROUP BY modern_player_id
) WHERE links > 1
