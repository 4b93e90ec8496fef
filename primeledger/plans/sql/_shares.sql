WITH r AS (
  SELECT e.player_id, e.player_name, e.season, p.team_key, e.win_shares
  FROM {{_enriched}} e JOIN {{_panel}} p ON e.player_id = p.player_id AND e.season = p.season
  WHERE e.win_shares IS NOT NULL
), t AS (SELECT team_key, season, sum(win_shares)::DOUBLE AS team_total FROM r GROUP BY team_key, season)
SELECT r.player_id, r.player_name, r.season, r.team_key, r.win_shares, t.team_total, s.win_pct,
       r.win_shares::DOUBLE / nullif(t.team_total, 0) * s.win_pct::DOUBLE AS winning_impact_raw
FROM r JOIN t ON r.team_key = t.team_key AND r.season = t.season
JOIN {{_standings}} s ON r.team_key = s.team_key AND r.season = s.season
