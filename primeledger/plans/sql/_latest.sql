WITH trimmed AS (
  SELECT player_id, generated_at, regexp_replace(text, '^\s+|\s+$', '', 'g') AS text FROM description_store)
SELECT player_id, arg_min(text, (-epoch_us(generated_at), text)) AS text, max(generated_at) AS generated_at
FROM trimmed WHERE text <> '' GROUP BY player_id
