SELECT * FROM {{_careers}}
