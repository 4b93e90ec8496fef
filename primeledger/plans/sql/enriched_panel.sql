SELECT * FROM {{_enriched}}
