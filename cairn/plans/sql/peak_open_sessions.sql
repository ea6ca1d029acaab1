-- Per day with a session start: the most sessions open at one of its starts, or at its first millisecond.
WITH s AS (SELECT session_id, min(timestamp_ms) AS a, max(timestamp_ms) AS b FROM log_entries
           GROUP BY session_id HAVING bool_or(session_start)),
days AS (SELECT DISTINCT CAST(floor(a / 86400000) AS BIGINT) AS day FROM s),
moments AS (SELECT DISTINCT CAST(floor(a / 86400000) AS BIGINT) AS day, a AS ms FROM s
            UNION SELECT day, day * 86400000 FROM days),
n AS (SELECT day, ms, count(*) AS open FROM moments JOIN s ON s.a <= ms AND ms <= s.b GROUP BY day, ms)
SELECT day, max(open) AS peak_sessions, min(ms) FILTER (open = top) AS peak_ms
FROM (SELECT *, max(open) OVER (PARTITION BY day) AS top FROM n) GROUP BY day
