-- over: profiles one
SELECT "user", date, (SELECT CAST(count(*) AS BIGINT) FROM stargazers) AS total
FROM stargazers ORDER BY date, "user" LIMIT 5
