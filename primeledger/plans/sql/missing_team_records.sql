SELECT p.team_key, e.season, count(*) AS player_rows FROM {{_enriched}} e JOIN {{_panel}} p ON e.player_id = p.player_id AND e.season = p.season WHERE e.win_shares IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {{_standings}} s WHERE s.team_key = p.team_key AND s.season = e.season) GROUP BY p.team_key, e.season
