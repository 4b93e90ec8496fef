SELECT * FROM {{_panel}}
