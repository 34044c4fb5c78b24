-- over: archive one
SELECT event_id, actor_login AS login, created_at, day FROM target_stars
