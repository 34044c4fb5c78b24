-- over: archive all
, latest AS (SELECT login, arg_max(u, fetched_at) AS p FROM user_profiles u GROUP BY login),
listed AS (SELECT DISTINCT repo AS target_repo, user_login AS login, CAST(max(starred_at) AS DATE) AS starred
  FROM repo_stars WHERE repo IN (SELECT target_repo FROM scan_targets) GROUP BY ALL),
flags AS (
  SELECT target_repo, l.login,
    coalesce(p.followers < 2 AND p.following < 2 AND p.public_gists = 0 AND p.public_repos < 5
      AND CAST(p.created_at AS DATE) > DATE '2022-01-01' AND p.email IS NULL AND p.bio IS NULL
      AND coalesce(p.blog, '') = '' AND p.hireable IS NULL
      AND starred = CAST(p.updated_at AS DATE) AND starred = CAST(p.created_at AS DATE), false) AS f
  FROM listed l JOIN latest USING (login)
),
known AS (
  SELECT coalesce(a.target_repo, f.target_repo) AS target_repo, coalesce(a.actor, f.login) AS login,
    coalesce(a.fake_acct LIKE '%suspected%', false) AS a, coalesce(f.f, false) AS p
  FROM actor_labels a FULL JOIN flags f ON a.target_repo = f.target_repo AND a.actor = f.login
)
SELECT t.target_repo, count(k.login) AS accounts,
  count(*) FILTER (WHERE a) AS by_archive, count(*) FILTER (WHERE p) AS by_profile,
  count(*) FILTER (WHERE a AND p) AS by_both, count(*) FILTER (WHERE a OR p) AS by_either,
  CASE WHEN count(k.login) > 0 THEN count(*) FILTER (WHERE a OR p) / count(k.login) * 100 END AS p_suspected,
  count(*) FILTER (WHERE (a OR p) AND l.login IS NULL) AS gone
FROM scan_targets t LEFT JOIN known k USING (target_repo)
LEFT JOIN listed l ON l.target_repo = k.target_repo AND l.login = k.login
GROUP BY t.target_repo
