-- One report line per window with true bounds, UTC ISO-8601 millisecond times.
WITH w AS (SELECT timestamp_ms, (timestamp_ms - ((timestamp_ms % 3600000) + 3600000) % 3600000) - k * 3600000 AS ws
           FROM points, range(2) r(k))
SELECT ws + 7200000 - 1 AS max_timestamp,
       '[' || strftime(make_timestamp(ws * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') || ', '
           || strftime(make_timestamp((ws + 7200000) * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') || '): '
           || string_agg(strftime(make_timestamp(timestamp_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ'), ',' ORDER BY timestamp_ms) AS line
FROM w GROUP BY ws
