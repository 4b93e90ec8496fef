SELECT * FROM {{_shares}}
