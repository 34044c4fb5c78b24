-- over: profiles one
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE matches_fake_heuristic = 1) AS BIGINT) AS fake,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE matches_fake_heuristic = 1) / count(*) * 100 END AS p_fake
FROM classified
