-- over: archive one
SELECT CAST(count(*) AS BIGINT) AS cohort,
  CAST(count(*) FILTER (WHERE n_dates = 1 AND n_repos = 1 AND n_orgs = 1 AND n <= 2) AS BIGINT) AS low,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE n_dates = 1 AND n_repos = 1 AND n_orgs = 1 AND n <= 2) / count(*) END AS share
FROM actor_activity
