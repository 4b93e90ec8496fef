WITH r AS (SELECT DISTINCT CASE WHEN season < '1996-97' THEN 'old' ELSE 'modern' END AS side, player_id, player_name
           FROM {{_panel}}),
k AS (SELECT {{@name_key:player_name}} AS name_key FROM r)
SELECT name_key, count(*) AS records_est, count(*)::DOUBLE / (SELECT count(*) FROM k) AS tf_est
FROM k WHERE name_key IS NOT NULL GROUP BY name_key HAVING count(*) >= 0.0001 * (SELECT count(*) FROM k)
