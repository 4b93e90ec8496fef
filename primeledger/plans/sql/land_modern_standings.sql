SELECT * FROM {{_ms}}
