-- current source-A per-game lines: rows of each key's last-landed pull, repeats collapsed
SELECT DISTINCT d.player_id, d.player_name, d.season, d.team_id, d.gp, d.mp_pg, d.pts_pg, d.reb_pg,
       d.ast_pg, d.stl_pg, d.blk_pg, d.tov_pg
FROM (SELECT DISTINCT * FROM modern_totals) d
JOIN (SELECT player_id, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id
      FROM (SELECT DISTINCT * FROM modern_totals) GROUP BY player_id, season) w
  ON d.player_id IS NOT DISTINCT FROM w.player_id AND d.season IS NOT DISTINCT FROM w.season
 AND d.pull_id = w.pull_id
