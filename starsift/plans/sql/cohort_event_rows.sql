-- over: archive one
SELECT event_id, type, actor_login, actor_avatar_url, repo_name, org_login, payload, created_at, day FROM event_rows
