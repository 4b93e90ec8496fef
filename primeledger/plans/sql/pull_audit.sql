SELECT 'modern_totals' AS log_name, l.season, l.pulls, l.rows_landed, d.distinct_rows,
       coalesce(c.current_rows, 0) AS current_rows, d.distinct_rows - coalesce(c.current_rows, 0) AS superseded_rows,
       l.first_pulled_at, l.last_pulled_at
FROM (SELECT season, count(DISTINCT pull_id) AS pulls, count(*) AS rows_landed, min(pulled_at) AS first_pulled_at,
             max(pulled_at) AS last_pulled_at FROM modern_totals GROUP BY season) l
JOIN (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM modern_totals) GROUP BY season) d ON l.season = d.season
LEFT JOIN (SELECT d.season, count(*) AS current_rows
           FROM (SELECT DISTINCT * FROM modern_totals) d
           JOIN (SELECT player_id, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id FROM modern_totals GROUP BY player_id, season) w
             ON d.player_id IS NOT DISTINCT FROM w.player_id AND d.season IS NOT DISTINCT FROM w.season AND d.pull_id = w.pull_id
           GROUP BY d.season) c ON l.season = c.season
UNION ALL
SELECT 'modern_standings' AS log_name, l.season, l.pulls, l.rows_landed, d.distinct_rows,
       coalesce(c.current_rows, 0) AS current_rows, d.distinct_rows - coalesce(c.current_rows, 0) AS superseded_rows,
       l.first_pulled_at, l.last_pulled_at
FROM (SELECT season, count(DISTINCT pull_id) AS pulls, count(*) AS rows_landed, min(pulled_at) AS first_pulled_at,
             max(pulled_at) AS last_pulled_at FROM modern_standings GROUP BY season) l
JOIN (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM modern_standings) GROUP BY season) d ON l.season = d.season
LEFT JOIN (SELECT d.season, count(*) AS current_rows
           FROM (SELECT DISTINCT * FROM modern_standings) d
           JOIN (SELECT team_id, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id FROM modern_standings GROUP BY team_id, season) w
             ON d.team_id IS NOT DISTINCT FROM w.team_id AND d.season IS NOT DISTINCT FROM w.season AND d.pull_id = w.pull_id
           GROUP BY d.season) c ON l.season = c.season
UNION ALL
SELECT 'old_stints' AS log_name, l.season, l.pulls, l.rows_landed, d.distinct_rows,
       coalesce(c.current_rows, 0) AS current_rows, d.distinct_rows - coalesce(c.current_rows, 0) AS superseded_rows,
       l.first_pulled_at, l.last_pulled_at
FROM (SELECT season, count(DISTINCT pull_id) AS pulls, count(*) AS rows_landed, min(pulled_at) AS first_pulled_at,
             max(pulled_at) AS last_pulled_at FROM old_stints GROUP BY season) l
JOIN (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM old_stints) GROUP BY season) d ON l.season = d.season
LEFT JOIN (SELECT d.season, count(*) AS current_rows
           FROM (SELECT DISTINCT * FROM old_stints) d
           JOIN (SELECT slug, season, team, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id FROM old_stints GROUP BY slug, season, team) w
             ON d.slug IS NOT DISTINCT FROM w.slug AND d.season IS NOT DISTINCT FROM w.season AND d.team IS NOT DISTINCT FROM w.team AND d.pull_id = w.pull_id
           GROUP BY d.season) c ON l.season = c.season
UNION ALL
SELECT 'old_standings' AS log_name, l.season, l.pulls, l.rows_landed, d.distinct_rows,
       coalesce(c.current_rows, 0) AS current_rows, d.distinct_rows - coalesce(c.current_rows, 0) AS superseded_rows,
       l.first_pulled_at, l.last_pulled_at
FROM (SELECT season, count(DISTINCT pull_id) AS pulls, count(*) AS rows_landed, min(pulled_at) AS first_pulled_at,
             max(pulled_at) AS last_pulled_at FROM old_standings GROUP BY season) l
JOIN (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM old_standings) GROUP BY season) d ON l.season = d.season
LEFT JOIN (SELECT d.season, count(*) AS current_rows
           FROM (SELECT DISTINCT * FROM old_standings) d
           JOIN (SELECT team, season, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id FROM old_standings GROUP BY team, season) w
             ON d.team IS NOT DISTINCT FROM w.team AND d.season IS NOT DISTINCT FROM w.season AND d.pull_id = w.pull_id
           GROUP BY d.season) c ON l.season = c.season
UNION ALL
SELECT 'advanced_stats' AS log_name, l.season, l.pulls, l.rows_landed, d.distinct_rows,
       coalesce(c.current_rows, 0) AS current_rows, d.distinct_rows - coalesce(c.current_rows, 0) AS superseded_rows,
       l.first_pulled_at, l.last_pulled_at
FROM (SELECT season, count(DISTINCT pull_id) AS pulls, count(*) AS rows_landed, min(pulled_at) AS first_pulled_at,
             max(pulled_at) AS last_pulled_at FROM advanced_stats GROUP BY season) l
JOIN (SELECT season, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM advanced_stats) GROUP BY season) d ON l.season = d.season
LEFT JOIN (SELECT d.season, count(*) AS current_rows
           FROM (SELECT DISTINCT * FROM advanced_stats) d
           JOIN (SELECT slug, season, team, arg_max(pull_id, (pulled_at, pull_id)) AS pull_id FROM advanced_stats GROUP BY slug, season, team) w
             ON d.slug IS NOT DISTINCT FROM w.slug AND d.season IS NOT DISTINCT FROM w.season AND d.team IS NOT DISTINCT FROM w.team AND d.pull_id = w.pull_id
           GROUP BY d.season) c ON l.season = c.season
