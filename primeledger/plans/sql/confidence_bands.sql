SELECT count(*) AS total, count(*) FILTER (WHERE match_probability >= 0.95) AS high, count(*) FILTER (WHERE match_probability >= 0.80 AND match_probability < 0.95) AS medium, count(*) FILTER (WHERE match_probability < 0.80) AS low FROM {{_crosswalk}}
