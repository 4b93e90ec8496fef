WITH names AS (
  SELECT player_id, arg_max(player_name, (season, player_name)) AS player_name FROM {{_panel}} GROUP BY player_id
), own AS (
  SELECT * FROM {{_panel}} WHERE player_id IN (SELECT player_id FROM {{_panel}} WHERE season >= '1996-97')
   AND player_id NOT IN (SELECT player_id FROM {{_enriched}} WHERE per IS NOT NULL)
), c AS (
  SELECT o.player_id, l.slug, count(DISTINCT o.season) AS n
  FROM own o JOIN {{_lines}} l ON l.season = o.season AND l.games = o.games_played AND l.games > 0
   AND abs(l.minutes - o.games_played * o.min_per_game) <= 0.5 + 0.05 * o.games_played
  GROUP BY o.player_id, l.slug
), b AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, slug) AS r,
         count(*) OVER (PARTITION BY player_id, n) - 1 AS rivals FROM c
), s AS (SELECT player_id, count(DISTINCT season) AS seasons FROM own GROUP BY player_id)
SELECT s.player_id, names.player_name, b.slug, coalesce(b.n, 0) AS fitting_seasons, s.seasons,
       coalesce(b.rivals, 0) AS rivals, coalesce(b.rivals = 0 AND b.n >= 2 AND 2 * b.n >= s.seasons, false) AS certain
FROM s LEFT JOIN b ON b.player_id = s.player_id AND b.r = 1 LEFT JOIN names ON names.player_id = s.player_id
