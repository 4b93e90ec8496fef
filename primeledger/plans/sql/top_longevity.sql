SELECT DISTINCT player_name, longevity_z FROM {{_mart}} WHERE longevity_z IS NOT NULL ORDER BY longevity_z DESC, player_name LIMIT 10
