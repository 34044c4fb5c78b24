SELECT event_id, type, actor_login, actor_avatar_url, repo_name, org_login, payload, created_at,
  CAST(created_at AS DATE) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY day) AS k FROM archive_events)
WHERE k = 1
