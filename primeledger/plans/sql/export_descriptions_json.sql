SELECT player_id, text FROM {{_latest}}
