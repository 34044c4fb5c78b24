-- over: profiles one
SELECT 'raw' AS series, date, raw_count AS count FROM star_history
UNION ALL
SELECT 'real' AS series, date, real_count AS count FROM star_history WHERE real_count > 0
