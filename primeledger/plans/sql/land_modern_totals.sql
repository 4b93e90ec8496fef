SELECT * FROM {{_mt}}
