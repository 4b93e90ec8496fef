SELECT season, count(*) AS unmatched, coalesce(list_sort(list(player_name) FILTER (WHERE player_name IS NOT NULL)), []) AS names FROM {{_enriched}} WHERE (CASE WHEN season >= '1996-97' THEN per ELSE bpm END) IS NULL GROUP BY season
