WITH w AS (SELECT timestamp_ms, (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
           FROM points, range(2) r(k))
SELECT ws AS window_start_ms, CAST(count(*) AS BIGINT) AS points,
       CAST(count(DISTINCT timestamp_ms) AS BIGINT) AS distinct_points
FROM w GROUP BY ws
