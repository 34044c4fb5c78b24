-- over: archive one
SELECT a.repo, a.actor, l.fake_acct, CAST(count(*) AS BIGINT) AS n_actions, min(a.created_at) AS first_at
FROM actions a
JOIN suspicious_repos s ON s.target_repo = a.target_repo AND s.repo = a.repo
JOIN actor_labels l ON l.target_repo = a.target_repo AND l.actor = a.actor
GROUP BY a.repo, a.actor, l.fake_acct
