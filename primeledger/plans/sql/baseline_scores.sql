WITH k AS (SELECT * FROM {{_enriched}} WHERE bpm IS NOT NULL AND ts_pct IS NOT NULL),
b AS (SELECT avg(bpm::DOUBLE) AS bm, stddev_samp(bpm::DOUBLE) AS bs, avg(ts_pct::DOUBLE) AS tm,
             stddev_samp(ts_pct::DOUBLE) AS ts
      FROM k WHERE season >= '1996-97' AND games_played >= 20)
SELECT player_id, player_name, season, (bpm::DOUBLE - bm) / nullif(bs, 0) AS bpm_z,
       (ts_pct::DOUBLE - tm) / nullif(ts, 0) AS ts_z,
       ((bpm::DOUBLE - bm) / nullif(bs, 0) + (ts_pct::DOUBLE - tm) / nullif(ts, 0)) / 2 AS era_score
FROM k, b WHERE season < '1996-97'
