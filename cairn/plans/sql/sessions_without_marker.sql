SELECT session_id, CAST(count(*) AS BIGINT) AS entries, min(timestamp_ms) AS first_ms, max(timestamp_ms) AS last_ms
FROM log_entries GROUP BY session_id HAVING NOT coalesce(bool_or(session_start), false)
