SELECT slug, season,
       coalesce(max(games_played) FILTER (is_combined_totals), sum(games_played) FILTER (NOT is_combined_totals)) AS games,
       coalesce(max(minutes_played) FILTER (is_combined_totals), sum(minutes_played) FILTER (NOT is_combined_totals)) AS minutes
FROM {{_adv_current}} GROUP BY slug, season
