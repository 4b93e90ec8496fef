SELECT * FROM {{_tf}}
