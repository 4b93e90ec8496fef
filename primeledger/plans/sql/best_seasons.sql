SELECT * FROM {{_mart}} WHERE player_name IN (SELECT name_old FROM link_reviews WHERE decision = 'confirmed') ORDER BY player_name, peak_z DESC NULLS LAST, season
