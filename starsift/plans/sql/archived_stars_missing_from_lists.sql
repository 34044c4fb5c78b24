-- over: archive all
SELECT c.target_repo, c.actor AS login, max(t.created_at) AS last_star_at
FROM cohort c
JOIN target_stars t ON t.target_repo = c.target_repo AND t.actor_login = c.actor
WHERE NOT EXISTS (SELECT 1 FROM repo_stars r WHERE r.repo = c.target_repo AND r.user_login = c.actor)
GROUP BY c.target_repo, c.actor
