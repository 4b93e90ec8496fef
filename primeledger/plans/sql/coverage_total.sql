SELECT count(*) AS total, count(CASE WHEN season >= '1996-97' THEN per ELSE bpm END) AS matched, count(CASE WHEN season >= '1996-97' THEN per ELSE bpm END)::DOUBLE / nullif(count(*), 0) AS match_rate FROM {{_enriched}}
