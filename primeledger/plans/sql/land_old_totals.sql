SELECT slug, name, season, team, games_played, min_per_game, pts_per_game, reb_per_game, ast_per_game, stl_per_game, blk_per_game, tov_per_game FROM {{_ot}}
