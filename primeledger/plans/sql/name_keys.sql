SELECT name, {{@name_key:name}} AS name_key
FROM (SELECT player_name AS name FROM modern_totals UNION SELECT name FROM old_stints
      UNION SELECT name FROM advanced_stats UNION SELECT player_name FROM name_overrides)
WHERE name IS NOT NULL
