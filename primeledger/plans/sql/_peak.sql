SELECT player_id, player_name, season, ws_per_48,
       (ws_per_48::DOUBLE - avg(ws_per_48::DOUBLE) OVER (PARTITION BY season))
       / nullif(stddev_samp(ws_per_48::DOUBLE) OVER (PARTITION BY season), 0) AS peak_z
FROM {{_enriched}}
WHERE ws_per_48 IS NOT NULL AND games_played * min_per_game >= 500
