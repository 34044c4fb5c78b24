SELECT d.day, d.rows, CAST(d.rows - coalesce(f.firsts, 0) AS BIGINT) AS repeated, d.late, d.null_login,
  d.null_repo, d.null_payload, d.bad_payload, d.bots
FROM (
  SELECT day, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE CAST(timezone('UTC', created_at) AS DATE) < day) AS BIGINT) AS late,
    CAST(count(*) FILTER (WHERE actor_login IS NULL) AS BIGINT) AS null_login,
    CAST(count(*) FILTER (WHERE repo_name IS NULL) AS BIGINT) AS null_repo,
    CAST(count(*) FILTER (WHERE payload IS NULL) AS BIGINT) AS null_payload,
    CAST(count(*) FILTER (WHERE payload IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT' END, false)) AS BIGINT) AS bad_payload,
    CAST(count(*) FILTER (WHERE ends_with(actor_login, '[bot]')) AS BIGINT) AS bots
  FROM archive_events GROUP BY day
) d
LEFT JOIN (
  SELECT first_day AS day, count(*) AS firsts FROM (SELECT event_id, min(day) AS first_day FROM archive_events GROUP BY event_id) GROUP BY first_day
) f USING (day)
