SELECT team_id::VARCHAR AS team_key, season, TRY_CAST(win_pct::VARCHAR AS DECIMAL(5,3)) AS win_pct FROM {{_ms}}
UNION ALL
SELECT team, season, TRY_CAST(win_pct::VARCHAR AS DECIMAL(5,3)) FROM {{_osd}}
