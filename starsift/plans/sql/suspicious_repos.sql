-- over: archive one
SELECT repo FROM suspicious_repos
