SELECT * FROM {{_era}}
