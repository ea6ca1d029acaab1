WITH d AS (SELECT e.*, timestamp_ms - ((timestamp_ms % 86400000) + 86400000) % 86400000 AS day_start_ms FROM log_entries e)
SELECT day_start_ms, CAST(count(DISTINCT session_id) AS BIGINT) AS active_sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE session_start) AS BIGINT) AS started_sessions,
       CAST(count(*) AS BIGINT) AS entries
FROM d GROUP BY day_start_ms
