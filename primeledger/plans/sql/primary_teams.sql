SELECT slug, name, season, count(*) AS stints, arg_min(team, (-coalesce(games_played, -1), team)) AS team,
       arg_min(games_played, (-coalesce(games_played, -1), team)) AS team_games,
       count(*) FILTER (WHERE games_played IS NOT DISTINCT FROM
                        (SELECT max(s2.games_played) FROM {{_stints}} s2
                         WHERE s2.slug = s.slug AND s2.name = s.name AND s2.season = s.season)) > 1 AS tied
FROM {{_stints}} s GROUP BY slug, name, season HAVING count(*) > 1
