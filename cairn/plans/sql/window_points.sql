-- Points in each two-hour window, advancing hourly.
WITH w AS (SELECT timestamp_ms, (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
           FROM points, range(2) r(k))
SELECT ws + 7200000 - 1 AS max_timestamp, list(timestamp_ms ORDER BY timestamp_ms) AS timestamps
FROM w GROUP BY ws
