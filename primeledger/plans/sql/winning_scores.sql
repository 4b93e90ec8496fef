SELECT * FROM {{_winning}}
