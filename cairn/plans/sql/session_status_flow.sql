WITH entries AS (
  SELECT DISTINCT session_id, timestamp_ms, status FROM log_entries WHERE status IS NOT NULL
), moves AS (
  SELECT session_id, status, lead(status) OVER (PARTITION BY session_id ORDER BY timestamp_ms, status) AS next_status
  FROM entries
)
SELECT status, next_status, count(*) AS transitions, count(DISTINCT session_id) AS sessions
FROM moves GROUP BY status, next_status
