-- Per session and 48-hour window (every hour) holding a start entry.
WITH w AS (SELECT e.*, (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
           FROM log_entries e, range(48) r(k)),
g AS (SELECT session_id, ws, min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
             bool_or(session_start) AS started FROM w GROUP BY session_id, ws),
s AS (SELECT session_id, ws, timestamp_ms, max(status) AS status FROM w GROUP BY session_id, ws, timestamp_ms)
SELECT g.session_id, g.ws AS window_start_ms, g.ws + 172800000 AS window_end_ms, s.status,
       g.start_time, g.end_time
FROM g JOIN s ON s.session_id = g.session_id AND s.ws = g.ws AND s.timestamp_ms = g.end_time
WHERE g.started
