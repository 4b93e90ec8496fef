SELECT DISTINCT d.slug, d.name, d.season, d.team,
       CASE WHEN len(d.positions) > 0 THEN array_to_string(d.positions, ',') END AS positions,
       d.age, d.games_played, d.minutes_played, d.player_efficiency_rating, d.true_shooting_percentage,
       d.usage_percentage, d.offensive_win_shares, d.defensive_win_shares, d.win_shares,
       d.win_shares_per_48_minutes, d.offensive_box_plus_minus, d.defensive_box_plus_minus,
       d.box_plus_minus, d.value_over_replacement_player, d.is_combined_totals
FROM (SELECT DISTINCT * FROM advanced_stats) d
JOIN (SELECT slug, season, team, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id
      FROM (SELECT DISTINCT * FROM advanced_stats) GROUP BY slug, season, team) w
  ON d.slug IS NOT DISTINCT FROM w.slug AND d.season IS NOT DISTINCT FROM w.season
 AND d.team IS NOT DISTINCT FROM w.team AND d.pull_id = w.pull_id
