WITH names AS (
-- each season's careers from their prime rows up to it, standardised and ranked within the season
  SELECT player_id, arg_max(player_name, (season, player_name)) AS player_name FROM {{_panel}} GROUP BY player_id
), c AS (
  SELECT s.season, r.canonical_player_id AS player_id, count(*) AS n, avg(r.peak_z) AS p, avg(r.winning_z) AS w,
         avg(r.era_score) AS e
  FROM (SELECT DISTINCT season FROM {{_panel}}) s JOIN {{_rows}} r ON r.season <= s.season
  WHERE round(r.peak_z, 9) >= 1.0 GROUP BY s.season, r.canonical_player_id
), z AS (
  SELECT *, (n - avg(n) OVER q) / nullif(stddev_samp(n) OVER q, 0) AS l FROM c WINDOW q AS (PARTITION BY season)
), m AS (
  SELECT *, (coalesce(p * 35, 0) + coalesce(w * 30, 0) + coalesce(e * 20, 0) + coalesce(l * 15, 0))
            / (if(p IS NULL, 0, 35) + if(w IS NULL, 0, 30) + if(e IS NULL, 0, 20) + if(l IS NULL, 0, 15)) AS composite
  FROM z
)
SELECT m.season, m.player_id, names.player_name, m.n AS prime_season_count, m.composite,
       (row_number() OVER (PARTITION BY m.season ORDER BY round(m.composite, 9) DESC, round(m.p, 9) DESC, m.player_id))
         ::INTEGER AS rank
FROM m LEFT JOIN names ON m.player_id = names.player_id
