SELECT 'old_totals' AS table_name, season, count(*) AS rows_written FROM {{_ot}} WHERE season < '1996-97' GROUP BY season
UNION ALL SELECT 'old_standings', season, count(*) FROM {{_osd}} WHERE season < '1996-97' GROUP BY season
UNION ALL SELECT 'advanced', season, count(*) FROM {{_adv}} WHERE season < '1996-97' GROUP BY season
