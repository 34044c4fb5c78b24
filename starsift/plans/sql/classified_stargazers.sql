-- over: profiles one
SELECT username, starred_at, created_at, updated_at, bio, blog, company, name, email, followers, following, location, hireable, public_gists, public_repos, starred_url, subscriptions_url, twitter_username, raw_data, url, user_url, matches_fake_heuristic FROM classified
