WITH o AS (SELECT player_name, substr(max(season), 1, 4)::INTEGER + 1 AS y FROM {{_panel}}
           WHERE season < '1996-97' GROUP BY player_name HAVING max(season) >= '1992-93'),
m AS (SELECT player_name, substr(min(season), 1, 4)::INTEGER + 1 AS y FROM {{_panel}}
      WHERE season >= '1996-97' GROUP BY player_name HAVING min(season) <= '2000-01')
SELECT (m.y - o.y)::INTEGER AS gap, count(*) AS pairs FROM o JOIN m ON o.player_name = m.player_name GROUP BY 1
