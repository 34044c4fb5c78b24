SELECT login, created_at, updated_at, followers, fetched_at, raw_data
FROM (SELECT DISTINCT ON (login) * FROM user_profiles ORDER BY login, fetched_at DESC) p
