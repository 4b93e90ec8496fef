-- current source-B stints with a known player (pull columns dropped, repeats collapsed)
SELECT DISTINCT d.slug, d.name, d.season, d.team, d.games_played, d.minutes_played, d.points,
       d.offensive_rebounds, d.defensive_rebounds, d.assists, d.steals, d.blocks, d.turnovers
FROM (SELECT DISTINCT * FROM old_stints) d
JOIN (SELECT slug, season, team, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id
      FROM (SELECT DISTINCT * FROM old_stints) GROUP BY slug, season, team) w
  ON d.slug IS NOT DISTINCT FROM w.slug AND d.season IS NOT DISTINCT FROM w.season
 AND d.team IS NOT DISTINCT FROM w.team AND d.pull_id = w.pull_id
WHERE d.slug IS NOT NULL AND d.name IS NOT NULL
