-- over: archive all
SELECT tg.target_repo,
  CAST(coalesce(c.cohort, 0) AS BIGINT) AS cohort,
  CAST(coalesce(c.heavy, 0) AS BIGINT) AS heavy,
  CAST(coalesce(c.actions, 0) AS BIGINT) AS actions,
  CAST(coalesce(s.star_events, 0) AS BIGINT) AS star_events
FROM tg
LEFT JOIN (SELECT target_repo, count(*) AS cohort, count(*) FILTER (WHERE n_repos > 200) AS heavy, sum(n) AS actions
           FROM actor_activity GROUP BY target_repo) c USING (target_repo)
LEFT JOIN (SELECT target_repo, count(*) AS star_events FROM target_stars GROUP BY target_repo) s USING (target_repo)
