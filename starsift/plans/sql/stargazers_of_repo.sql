-- over: profiles one
SELECT "user", date FROM stargazers
