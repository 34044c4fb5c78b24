-- over: archive one
SELECT l.fake_acct, a.event, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT a.actor) AS BIGINT) AS actors
FROM actions a JOIN actor_labels l USING (target_repo, actor)
GROUP BY l.fake_acct, a.event
