WITH w AS (SELECT timestamp_ms, timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000 AS ws FROM points)
SELECT ws + 3600000 - 1 AS max_timestamp, list(timestamp_ms ORDER BY timestamp_ms) AS timestamps
FROM w GROUP BY ws
