SELECT * FROM {{_mart}} ORDER BY peak_z DESC NULLS LAST
