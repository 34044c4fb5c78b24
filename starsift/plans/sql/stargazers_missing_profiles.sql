SELECT repo, user_login AS login, CAST(timezone('UTC', max(starred_at)) AS DATE) AS star_date
FROM repo_stars s
WHERE NOT EXISTS (SELECT 1 FROM user_profiles p WHERE p.login = s.user_login)
GROUP BY repo, user_login
