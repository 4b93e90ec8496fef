-- one line per (name, season): combined row first, then smallest slug, then smallest team
SELECT slug, name, season, team, positions, age, games_played, minutes_played, player_efficiency_rating,
       true_shooting_percentage, usage_percentage, offensive_win_shares, defensive_win_shares, win_shares,
       win_shares_per_48_minutes, offensive_box_plus_minus, defensive_box_plus_minus, box_plus_minus,
       value_over_replacement_player
FROM (SELECT *, row_number() OVER (PARTITION BY name, season
                                   ORDER BY is_combined_totals DESC, slug ASC NULLS FIRST, team ASC NULLS FIRST) AS rn
      FROM {{_adv_current}})
WHERE rn = 1
