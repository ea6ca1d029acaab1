-- One-hour windows every two hours; points in the gaps belong to no window.
WITH w AS (SELECT timestamp_ms, timestamp_ms - ((timestamp_ms % 7200000) + 7200000) % 7200000 AS ws FROM points)
SELECT ws + 3600000 - 1 AS max_timestamp, list(timestamp_ms ORDER BY timestamp_ms) AS timestamps
FROM w WHERE timestamp_ms < ws + 3600000 GROUP BY ws
