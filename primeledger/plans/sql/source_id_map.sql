WITH keys AS (SELECT DISTINCT slug, season, {{@name_key:name}} AS k FROM {{_adv_current}}),
modern AS (SELECT * FROM {{_panel}} WHERE season >= '1996-97'),
pairs AS (
  SELECT m.player_id, k.slug, count(DISTINCT m.season) AS shared,
         count(DISTINCT m.season) FILTER (l.games = m.games_played) AS agreeing
  FROM modern m JOIN keys k ON m.season = k.season AND m.player_name_key = k.k
  JOIN {{_lines}} l ON l.slug = k.slug AND l.season = k.season GROUP BY m.player_id, k.slug
), best AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY agreeing DESC, shared DESC, slug) AS r,
         count(*) OVER (PARTITION BY player_id) AS candidates FROM pairs
)
SELECT p.player_id, b.slug, coalesce(b.shared, 0) AS shared_seasons, coalesce(b.agreeing, 0) AS agreeing_seasons,
       coalesce(b.candidates, 0) AS candidates
FROM (SELECT DISTINCT player_id FROM modern) p LEFT JOIN best b ON p.player_id = b.player_id AND b.r = 1
