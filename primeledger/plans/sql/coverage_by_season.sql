SELECT season, count(*) AS total, count(CASE WHEN season >= '1996-97' THEN per ELSE bpm END) AS matched, count(CASE WHEN season >= '1996-97' THEN per ELSE bpm END)::DOUBLE / count(*) AS match_rate FROM {{_enriched}} GROUP BY season
