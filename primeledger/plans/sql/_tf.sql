SELECT name_key, count(*) AS records, count(*)::DOUBLE / (SELECT count(*) FROM {{_boundary}}) AS tf
FROM {{_boundary}} GROUP BY name_key
