SELECT DISTINCT d.team_id, d.season, d.wins, d.losses, d.win_pct
FROM (SELECT DISTINCT * FROM modern_standings) d
JOIN (SELECT team_id, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id
      FROM (SELECT DISTINCT * FROM modern_standings) GROUP BY team_id, season) w
  ON d.team_id IS NOT DISTINCT FROM w.team_id AND d.season IS NOT DISTINCT FROM w.season
 AND d.pull_id = w.pull_id
