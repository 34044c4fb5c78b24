-- over: profiles all
SELECT repo AS target_repo, CAST(date_trunc('week', starred_at) AS DATE) AS week_start,
  CAST(count(*) AS BIGINT) AS stars,
  CAST(count(*) FILTER (WHERE matches_fake_heuristic = 1) AS BIGINT) AS flagged,
  count(*) FILTER (WHERE matches_fake_heuristic = 1) / count(*) * 100 AS p_flagged
FROM classified GROUP BY 1, 2
