WITH s AS (
  SELECT p.*, abs(year_modern - year_old) AS gap, f.tf FROM {{_pairs}} p LEFT JOIN {{_tf}} f ON p.name_key = f.name_key
), o AS (
  SELECT *, CASE WHEN gap <= 1 THEN 'close' WHEN gap <= 3 THEN 'near' ELSE 'far' END AS year_level,
         (0.6 / 0.4) * (0.95 / tf) * CASE WHEN gap <= 1 THEN 0.85 / 0.3 WHEN gap <= 3 THEN 0.002 / 0.3
                                          ELSE 0.0003 / 0.4 END AS odds
  FROM s
)
SELECT modern_player_id, old_player_id, name_modern, name_old, year_modern, year_old, year_level,
       odds / (1 + odds) AS match_probability
FROM o
