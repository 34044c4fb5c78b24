-- over: archive all
SELECT actor, CAST(count(*) AS BIGINT) AS n_targets, list_sort(list(target_repo)) AS targets
FROM actor_labels WHERE fake_acct LIKE '%suspected%'
GROUP BY actor HAVING count(*) >= 2
