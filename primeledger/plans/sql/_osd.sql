SELECT DISTINCT d.team, d.season, d.wins, d.losses,
       CASE WHEN d.wins + d.losses <> 0 THEN d.wins::DOUBLE / (d.wins + d.losses) END AS win_pct
FROM (SELECT DISTINCT * FROM old_standings) d
JOIN (SELECT team, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id
      FROM (SELECT DISTINCT * FROM old_standings) GROUP BY team, season) w
  ON d.team IS NOT DISTINCT FROM w.team AND d.season IS NOT DISTINCT FROM w.season
 AND d.pull_id = w.pull_id
