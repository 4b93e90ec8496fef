SELECT player_id, prime_season_count,
       (prime_season_count - avg(prime_season_count) OVER ()) / nullif(stddev_samp(prime_season_count) OVER (), 0)
         AS longevity_z
FROM {{_careers}}
