SELECT session_id, status, session_start, timestamp_ms,
       (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS window_start_ms,
       (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 + 7200000 AS window_end_ms
FROM log_entries, range(2) r(k)
