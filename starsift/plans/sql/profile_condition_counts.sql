-- over: profiles one
SELECT condition, CAST(passing AS BIGINT) AS passing, CAST(total AS BIGINT) AS total FROM (
  SELECT
    count(*) FILTER (WHERE c_followers) AS followers, count(*) FILTER (WHERE c_following) AS following,
    count(*) FILTER (WHERE c_public_gists) AS public_gists, count(*) FILTER (WHERE c_public_repos) AS public_repos,
    count(*) FILTER (WHERE c_created_after) AS created_after, count(*) FILTER (WHERE c_email) AS email,
    count(*) FILTER (WHERE c_bio) AS bio, count(*) FILTER (WHERE c_blog) AS blog,
    count(*) FILTER (WHERE c_same_day) AS same_day, count(*) FILTER (WHERE c_hireable) AS hireable,
    count(*) AS total
  FROM classified
) UNPIVOT (passing FOR condition IN (followers, following, public_gists, public_repos, created_after, email, bio, blog, same_day, hireable))
