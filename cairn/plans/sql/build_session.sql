-- Per session with a start entry: first time, last time, greatest status at the last time.
WITH g AS (SELECT session_id, min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
                  bool_or(session_start) AS started
           FROM log_entries GROUP BY session_id)
SELECT g.session_id, (SELECT max(e.status) FROM log_entries e
                      WHERE e.session_id = g.session_id AND e.timestamp_ms = g.end_time) AS status,
       g.start_time, g.end_time
FROM g WHERE g.started
