WITH names AS (
  SELECT player_id, arg_max(player_name, (season, player_name)) AS player_name FROM {{_panel}} GROUP BY player_id
), r AS (
  SELECT m.canonical_player_id AS player_id, e.season, e.ws_per_48, p.season AS judged, p.peak_z
  FROM {{_ids}} m JOIN {{_enriched}} e ON e.player_id = m.player_id
  LEFT JOIN {{_peak}} p ON p.player_id = e.player_id AND p.season = e.season
  WHERE m.canonical_player_id NOT IN (SELECT player_id FROM {{_careers}})
)
SELECT r.player_id, any_value(n.player_name) AS player_name, count(DISTINCT r.season) AS seasons,
       count(DISTINCT r.season) FILTER (r.peak_z IS NOT NULL) AS scored_seasons, max(r.peak_z) AS best_peak_z,
       CASE WHEN count(r.ws_per_48) = 0 THEN 'no_metrics' WHEN count(r.judged) = 0 THEN 'little_play'
            ELSE 'below_bar' END AS reason
FROM r LEFT JOIN names n ON r.player_id = n.player_id GROUP BY r.player_id
