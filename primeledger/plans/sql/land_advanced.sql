SELECT * FROM {{_adv}}
