SELECT * FROM {{_peak}}
