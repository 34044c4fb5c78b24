-- over: profiles one
SELECT username, starred_at, created_at, updated_at, matches_fake_heuristic FROM classified
