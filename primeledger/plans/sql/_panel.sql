-- both eras as one typed panel; overrides fix source-A names before the key is taken
SELECT player_id, player_name, {{@name_key:player_name}} AS player_name_key, season, team_key, games_played,
       min_per_game, pts_per_game, reb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game
FROM (
  SELECT m.player_id::VARCHAR AS player_id, coalesce(o.player_name, m.player_name) AS player_name, m.season,
         m.team_id::VARCHAR AS team_key, m.gp::INTEGER AS games_played,
         TRY_CAST(m.mp_pg::VARCHAR AS DECIMAL(5,1)) AS min_per_game,
         TRY_CAST(m.pts_pg::VARCHAR AS DECIMAL(5,1)) AS pts_per_game,
         TRY_CAST(m.reb_pg::VARCHAR AS DECIMAL(5,1)) AS reb_per_game,
         TRY_CAST(m.ast_pg::VARCHAR AS DECIMAL(5,1)) AS ast_per_game,
         TRY_CAST(m.stl_pg::VARCHAR AS DECIMAL(5,1)) AS stl_per_game,
         TRY_CAST(m.blk_pg::VARCHAR AS DECIMAL(5,1)) AS blk_per_game,
         TRY_CAST(m.tov_pg::VARCHAR AS DECIMAL(5,1)) AS tov_per_game
  FROM {{_mt}} m
  LEFT JOIN (SELECT player_id, any_value(player_name) AS player_name FROM name_overrides GROUP BY player_id) o
    ON m.player_id = o.player_id
  UNION ALL
  SELECT slug, name, season, team, games_played,
         TRY_CAST(min_per_game::VARCHAR AS DECIMAL(5,1)), TRY_CAST(pts_per_game::VARCHAR AS DECIMAL(5,1)),
         TRY_CAST(reb_per_game::VARCHAR AS DECIMAL(5,1)), TRY_CAST(ast_per_game::VARCHAR AS DECIMAL(5,1)),
         TRY_CAST(stl_per_game::VARCHAR AS DECIMAL(5,1)), TRY_CAST(blk_per_game::VARCHAR AS DECIMAL(5,1)),
         TRY_CAST(tov_per_game::VARCHAR AS DECIMAL(5,1))
  FROM {{_ot}}
)
