WITH m AS (SELECT player_name_key AS name_key, season, count(DISTINCT player_id) AS modern_ids, count(*) AS n
           FROM {{_panel}} WHERE season >= '1996-97' AND player_name_key IS NOT NULL GROUP BY 1, 2),
a AS (SELECT player_name_key AS name_key, season, count(DISTINCT slug) AS advanced_slugs, count(*) AS n
      FROM {{_staged}} WHERE player_name_key IS NOT NULL GROUP BY 1, 2),
j AS (SELECT coalesce(m.name_key, a.name_key) AS name_key, coalesce(m.season, a.season) AS season,
             coalesce(m.modern_ids, 0) AS modern_ids, coalesce(a.advanced_slugs, 0) AS advanced_slugs,
             coalesce(m.n, 0) * greatest(coalesce(a.n, 0), 1) AS joined_rows
      FROM m FULL OUTER JOIN a ON m.name_key = a.name_key AND m.season = a.season)
SELECT * FROM j WHERE modern_ids > 1 OR advanced_slugs > 1
