-- over: profiles all
SELECT rp.repo AS target_repo,
  CAST(count(c.username) AS BIGINT) AS total,
  CAST(count(c.username) FILTER (WHERE c.matches_fake_heuristic = 1) AS BIGINT) AS fake,
  CASE WHEN count(c.username) > 0 THEN count(c.username) FILTER (WHERE c.matches_fake_heuristic = 1) / count(c.username) * 100 END AS p_fake
FROM rp LEFT JOIN classified c ON c.repo = rp.repo GROUP BY rp.repo
