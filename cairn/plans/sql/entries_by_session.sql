SELECT session_id,
       list(struct_pack(timestamp_ms := timestamp_ms, status := status, session_start := session_start)
            ORDER BY timestamp_ms, status NULLS FIRST, session_start) AS entries,
       CAST(count(*) AS BIGINT) AS entry_count
FROM log_entries GROUP BY session_id
