WITH w AS (SELECT e.*, (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
           FROM log_entries e, range(48) r(k)),
g AS (SELECT session_id, ws, count(*) AS n FROM w GROUP BY session_id, ws HAVING bool_or(session_start))
SELECT ws AS window_start_ms, CAST(count(*) AS BIGINT) AS sessions, CAST(sum(n) AS BIGINT) AS entries
FROM g GROUP BY ws
