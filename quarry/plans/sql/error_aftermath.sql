WITH known AS (
    SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT e.event_id AS error_id, e.user_id, e.ts AS error_ts, n.event_id AS next_id, n.event_type AS next_type, n.ts AS next_ts
FROM known e LEFT JOIN known n ON n.user_id = e.user_id AND n.ts > e.ts AND n.ts <= e.ts + INTERVAL 30 MINUTES
WHERE e.event_type = 'error'
