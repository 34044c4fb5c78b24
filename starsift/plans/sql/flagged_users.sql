-- over: profiles one
SELECT username, starred_at FROM classified WHERE matches_fake_heuristic = 1
