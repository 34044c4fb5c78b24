-- Relations of the profile detector (DuckDB dialect). {repos} is a query
-- giving the repos to classify in column repo.
WITH rp AS ({repos}),
current_profiles AS (
  SELECT DISTINCT ON (login) * FROM user_profiles ORDER BY login, fetched_at DESC
),
stargazers AS (
  SELECT s.repo, s.user_login AS "user", CAST(timezone('UTC', max(s.starred_at)) AS DATE) AS date
  FROM repo_stars s JOIN rp ON s.repo = rp.repo
  GROUP BY s.repo, s.user_login
),
enriched AS (
  SELECT s.repo, p.login AS username, s.date AS starred_at, p.created_at, p.updated_at, p.bio, p.blog,
    p.company, p.name, p.email, p.followers, p.following, p.location, p.hireable, p.public_gists,
    p.public_repos, p.starred_url, p.subscriptions_url, p.twitter_username, p.raw_data, p.url,
    'https://github.com/' || p.login AS user_url
  FROM stargazers s JOIN current_profiles p ON s."user" = p.login
),
conditions AS (
  SELECT e.*,
    coalesce(followers < 2, false) AS c_followers,
    coalesce(following < 2, false) AS c_following,
    coalesce(public_gists = 0, false) AS c_public_gists,
    coalesce(public_repos < 5, false) AS c_public_repos,
    CAST(timezone('UTC', created_at) AS DATE) > DATE '2022-01-01' AS c_created_after,
    email IS NULL AS c_email,
    bio IS NULL AS c_bio,
    coalesce(blog, '') = '' AS c_blog,
    starred_at = CAST(timezone('UTC', updated_at) AS DATE)
      AND CAST(timezone('UTC', updated_at) AS DATE) = CAST(timezone('UTC', created_at) AS DATE) AS c_same_day,
    hireable IS NULL AS c_hireable
  FROM enriched e
),
classified AS (
  SELECT *,
    CAST(CASE WHEN c_followers AND c_following AND c_public_gists AND c_public_repos AND c_created_after
      AND c_email AND c_bio AND c_blog AND c_same_day AND c_hireable THEN 1 ELSE 0 END AS INTEGER)
      AS matches_fake_heuristic
  FROM conditions
),
star_history AS (
  SELECT repo, date, raw_count, real_count,
    CAST(sum(raw_count) OVER (PARTITION BY repo ORDER BY date) AS BIGINT) AS raw_total,
    CAST(sum(real_count) OVER (PARTITION BY repo ORDER BY date) AS BIGINT) AS real_total
  FROM (
    SELECT repo, starred_at AS date, CAST(count(*) AS BIGINT) AS raw_count,
      CAST(count(*) FILTER (WHERE matches_fake_heuristic = 0) AS BIGINT) AS real_count
    FROM classified GROUP BY repo, starred_at
  ) d
)
