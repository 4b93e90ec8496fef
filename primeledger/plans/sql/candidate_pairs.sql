SELECT * FROM {{_pairs}}
