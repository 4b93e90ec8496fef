WITH d AS (
-- every pair of careers, the second one having all scores of the first
  SELECT a.player_id, b.player_id AS similar_id, b.player_name AS similar_name,
         round(sqrt(coalesce((a.peak_z - b.peak_z) ** 2, 0) + coalesce((a.winning_z - b.winning_z) ** 2, 0)
                    + coalesce((a.era_score - b.era_score) ** 2, 0)
                    + coalesce((a.longevity_z - b.longevity_z) ** 2, 0)), 9) AS distance
  FROM {{_profiles}} a JOIN {{_profiles}} b ON a.player_id <> b.player_id
   AND (a.peak_z IS NULL OR b.peak_z IS NOT NULL) AND (a.winning_z IS NULL OR b.winning_z IS NOT NULL)
   AND (a.era_score IS NULL OR b.era_score IS NOT NULL) AND (a.longevity_z IS NULL OR b.longevity_z IS NOT NULL)
), r AS (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY distance, similar_id) AS rank FROM d)
SELECT player_id, rank::INTEGER AS rank, similar_id, similar_name, distance FROM r WHERE rank <= 8
