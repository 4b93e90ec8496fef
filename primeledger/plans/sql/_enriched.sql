SELECT p.player_id, p.player_name, p.season, p.team_key AS team_id, p.games_played, p.min_per_game,
       s.per, s.ts_pct, s.usg_pct, s.win_shares, s.ws_per_48, s.bpm, s.vorp
FROM {{_panel}} p LEFT JOIN {{_staged}} s ON p.player_name_key = s.player_name_key AND p.season = s.season
WHERE p.season >= '1996-97'
UNION ALL
SELECT p.player_id, p.player_name, p.season, NULL::VARCHAR, p.games_played, p.min_per_game,
       s.per, s.ts_pct, s.usg_pct, s.win_shares, s.ws_per_48, s.bpm, s.vorp
FROM {{_panel}} p LEFT JOIN {{_staged}} s ON p.player_id = s.slug AND p.season = s.season
WHERE p.season < '1996-97'
