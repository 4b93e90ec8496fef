SELECT * FROM {{_ids}}
