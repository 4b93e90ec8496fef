SELECT player_id, player_name, season, winning_impact_raw,
       (winning_impact_raw - avg(winning_impact_raw) OVER (PARTITION BY season))
       / nullif(stddev_samp(winning_impact_raw) OVER (PARTITION BY season), 0) AS winning_z
FROM {{_shares}}
