SELECT * FROM {{_mart}} WHERE peak_z IS NOT NULL
