SELECT * FROM {{_standings}}
