SELECT * FROM {{_longevity}}
