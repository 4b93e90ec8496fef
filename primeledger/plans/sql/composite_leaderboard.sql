SELECT (row_number() OVER (ORDER BY composite DESC, peak_z DESC NULLS LAST, player_id))::INTEGER AS rank,
       player_id, player_name, composite, peak_z, winning_z, era_score, longevity_z
FROM {{_composite}} WHERE composite IS NOT NULL
ORDER BY rank LIMIT 100
