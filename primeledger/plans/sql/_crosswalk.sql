SELECT l.old_player_id, l.modern_player_id, l.name_old, l.name_modern, l.year_old, l.year_modern,
       l.match_probability,
       l.name_old IN (SELECT name_old FROM link_reviews WHERE decision = 'confirmed' AND name_old IS NOT NULL)
         AS manually_reviewed
FROM {{_links}} l
WHERE NOT EXISTS (SELECT 1 FROM link_reviews r WHERE r.decision = 'excluded'
                  AND r.old_player_id = l.old_player_id AND r.modern_player_id = l.modern_player_id)
