SELECT event_id, actor_login AS login, type, day FROM archive_events
WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
  AND actor_login IS NOT NULL AND NOT ends_with(actor_login, '[bot]')
