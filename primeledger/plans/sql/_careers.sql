WITH names AS (
  SELECT player_id, arg_max(player_name, (season, player_name)) AS player_name FROM {{_panel}} GROUP BY player_id
), agg AS (
  SELECT canonical_player_id AS player_id, count(*) AS prime_season_count, min(season) AS prime_span_start,
         max(season) AS prime_span_end, avg(peak_z) AS peak_z, avg(winning_z) AS winning_z, avg(era_score) AS era_score
  FROM {{_rows}} WHERE round(peak_z, 9) >= 1.0 GROUP BY canonical_player_id
)
SELECT a.player_id, n.player_name, a.prime_span_start, a.prime_span_end, a.prime_season_count,
       a.peak_z, a.winning_z, a.era_score
FROM agg a LEFT JOIN names n ON a.player_id = n.player_id
