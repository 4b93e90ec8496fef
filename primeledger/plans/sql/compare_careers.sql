WITH c AS (SELECT *, prime_span_start || ' – ' || prime_span_end AS span FROM {{_composite}}),
top AS (SELECT row_number() OVER (ORDER BY composite DESC, peak_z DESC NULLS LAST, player_id) AS r, player_id
        FROM c WHERE composite IS NOT NULL ORDER BY r LIMIT 100),
pairs AS (SELECT a.player_id AS id_a, b.player_id AS id_b FROM top a JOIN top b ON b.r = a.r + 1)
SELECT p.id_a, p.id_b, a.player_name AS name_a, b.player_name AS name_b, a.span AS span_a, b.span AS span_b,
       a.composite AS composite_a, b.composite AS composite_b, a.peak_z AS peak_z_a, b.peak_z AS peak_z_b,
       a.winning_z AS winning_z_a, b.winning_z AS winning_z_b, a.era_score AS era_score_a, b.era_score AS era_score_b,
       a.longevity_z AS longevity_z_a, b.longevity_z AS longevity_z_b
FROM pairs p JOIN c a ON p.id_a = a.player_id JOIN c b ON p.id_b = b.player_id
WHERE p.id_a <> p.id_b
