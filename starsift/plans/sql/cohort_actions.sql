-- over: archive one
SELECT actor, event, date, created_at, avatar_url, repo, org, payload, is_target_repo, is_star FROM actions
