SELECT * FROM {{_profiles}}
