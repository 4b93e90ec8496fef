WITH c AS (
  SELECT x.old_player_id, x.modern_player_id, max(x.match_probability) AS match_probability,
         count(DISTINCT l.season) AS slug_seasons, count(DISTINCT t.season) AS shared_seasons,
         count(DISTINCT t.season) FILTER (l.games = t.gp) AS agreeing_seasons
  FROM {{_crosswalk}} x
  LEFT JOIN {{_lines}} l ON l.slug = x.old_player_id AND l.season >= '1996-97'
  LEFT JOIN {{_mt}} t ON t.player_id = x.modern_player_id AND t.season = l.season
  GROUP BY x.old_player_id, x.modern_player_id
)
SELECT old_player_id, modern_player_id, match_probability, slug_seasons, shared_seasons, agreeing_seasons,
       CASE WHEN slug_seasons = 0 THEN 'unverified'
            WHEN shared_seasons > 0 AND 2 * agreeing_seasons >= shared_seasons THEN 'supported'
            ELSE 'contradicted' END AS verdict
FROM c
