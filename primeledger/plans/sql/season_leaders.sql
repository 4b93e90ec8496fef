SELECT season,
       arg_min(player_id, (-peak_z, player_id)) FILTER (WHERE peak_z IS NOT NULL) AS peak_player_id,
       arg_min(player_name, (-peak_z, player_id)) FILTER (WHERE peak_z IS NOT NULL) AS peak_player_name,
       max(peak_z) AS peak_z,
       arg_min(player_id, (-winning_z, player_id)) FILTER (WHERE winning_z IS NOT NULL) AS winning_player_id,
       arg_min(player_name, (-winning_z, player_id)) FILTER (WHERE winning_z IS NOT NULL) AS winning_player_name,
       max(winning_z) AS winning_z,
       arg_min(player_id, (-era_score, player_id)) FILTER (WHERE era_score IS NOT NULL) AS era_player_id,
       arg_min(player_name, (-era_score, player_id)) FILTER (WHERE era_score IS NOT NULL) AS era_player_name,
       max(era_score) AS era_score
FROM {{_mart}} GROUP BY season
