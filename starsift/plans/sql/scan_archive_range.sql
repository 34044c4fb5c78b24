SELECT * FROM archive_events WHERE day BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
