SELECT 'old' AS side, player_id, player_name, substr(max(season), 1, 4)::INTEGER + 1 AS year,
       {{@name_key:player_name}} AS name_key
FROM {{_panel}} WHERE season < '1996-97' GROUP BY player_id, player_name HAVING max(season) >= '1992-93'
UNION ALL
SELECT 'modern', player_id, player_name, substr(min(season), 1, 4)::INTEGER + 1, {{@name_key:player_name}}
FROM {{_panel}} WHERE season >= '1996-97' GROUP BY player_id, player_name HAVING min(season) <= '2000-01'
