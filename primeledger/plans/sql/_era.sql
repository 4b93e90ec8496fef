SELECT player_id, player_name, season, bpm, ts_pct,
       ((bpm::DOUBLE - avg(bpm::DOUBLE) OVER ()) / nullif(stddev_samp(bpm::DOUBLE) OVER (), 0)
        + (ts_pct::DOUBLE - avg(ts_pct::DOUBLE) OVER ()) / nullif(stddev_samp(ts_pct::DOUBLE) OVER (), 0)) / 2
       AS era_score
FROM {{_enriched}}
WHERE bpm IS NOT NULL AND ts_pct IS NOT NULL AND games_played * min_per_game >= 500
