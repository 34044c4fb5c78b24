SELECT repo, user_login AS login, max(starred_at) AS starred_at,
  CAST(timezone('UTC', max(starred_at)) AS DATE) AS star_date
FROM repo_stars GROUP BY repo, user_login
