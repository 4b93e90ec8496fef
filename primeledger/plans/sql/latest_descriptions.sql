SELECT * FROM {{_latest}}
