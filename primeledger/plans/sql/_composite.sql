SELECT *,
  CASE WHEN (CASE WHEN peak_z IS NOT NULL THEN 35 ELSE 0 END + CASE WHEN winning_z IS NOT NULL THEN 30 ELSE 0 END
             + CASE WHEN era_score IS NOT NULL THEN 20 ELSE 0 END + CASE WHEN longevity_z IS NOT NULL THEN 15 ELSE 0 END) > 0
  THEN (coalesce(peak_z * 35.0, 0) + coalesce(winning_z * 30.0, 0) + coalesce(era_score * 20.0, 0)
        + coalesce(longevity_z * 15.0, 0))
       / (CASE WHEN peak_z IS NOT NULL THEN 35.0 ELSE 0 END + CASE WHEN winning_z IS NOT NULL THEN 30.0 ELSE 0 END
          + CASE WHEN era_score IS NOT NULL THEN 20.0 ELSE 0 END + CASE WHEN longevity_z IS NOT NULL THEN 15.0 ELSE 0 END)
  END AS composite
FROM {{_profiles}}
