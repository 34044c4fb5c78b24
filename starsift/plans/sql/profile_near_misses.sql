-- over: profiles one
SELECT username, starred_at, fails[1] AS failed FROM (
  SELECT username, starred_at,
    list_filter([
      CASE WHEN NOT c_followers THEN 'followers' END, CASE WHEN NOT c_following THEN 'following' END,
      CASE WHEN NOT c_public_gists THEN 'public_gists' END, CASE WHEN NOT c_public_repos THEN 'public_repos' END,
      CASE WHEN NOT c_created_after THEN 'created_after' END, CASE WHEN NOT c_email THEN 'email' END,
      CASE WHEN NOT c_bio THEN 'bio' END, CASE WHEN NOT c_blog THEN 'blog' END,
      CASE WHEN NOT c_same_day THEN 'same_day' END, CASE WHEN NOT c_hireable THEN 'hireable' END
    ], lambda x: x IS NOT NULL) AS fails
  FROM classified
) f WHERE len(fails) = 1
