SELECT * FROM {{_links}}
