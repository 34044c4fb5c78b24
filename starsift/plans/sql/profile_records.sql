SELECT login, created_at, updated_at, bio, blog, email, followers, following, hireable,
  public_gists, public_repos, raw_data, fetched_at
FROM (SELECT DISTINCT ON (login) * FROM user_profiles ORDER BY login, fetched_at DESC) p
