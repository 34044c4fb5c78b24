-- over: profiles one
SELECT series, date, count, CAST(sum(count) OVER (PARTITION BY series ORDER BY date) AS BIGINT) AS total_github_stars
FROM (
  SELECT 'raw' AS series, date, raw_count AS count FROM star_history
  UNION ALL
  SELECT 'real' AS series, date, real_count AS count FROM star_history WHERE real_count > 0
) s
