SELECT event_id,
  type || coalesce(
    CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
         THEN nullif(CAST(json_extract(payload, '$.action') AS VARCHAR), 'null') END, '') AS event
FROM archive_events WHERE day BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
