SELECT slug, name, season,
       arg_min(team, (-coalesce(games_played, -1), team)) AS team,
       sum(games_played)::INTEGER AS games_played,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(minutes_played), 0)::DOUBLE / sum(games_played) END AS min_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(points), 0)::DOUBLE / sum(games_played) END AS pts_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(offensive_rebounds + defensive_rebounds), 0)::DOUBLE / sum(games_played) END AS reb_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(assists), 0)::DOUBLE / sum(games_played) END AS ast_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(steals), 0)::DOUBLE / sum(games_played) END AS stl_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(blocks), 0)::DOUBLE / sum(games_played) END AS blk_per_game,
       CASE WHEN sum(games_played) <> 0 THEN coalesce(sum(turnovers), 0)::DOUBLE / sum(games_played) END AS tov_per_game
FROM {{_stints}}
GROUP BY slug, name, season
