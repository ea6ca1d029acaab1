-- Latest job status per job and UTC day, with the day's event count.
WITH ev AS (SELECT job_id, timestamp_ms, job_status AS status,
                   timestamp_ms - ((timestamp_ms % 86400000) + 86400000) % 86400000 AS day_start_ms
            FROM job_messages
            WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY job_id, day_start_ms ORDER BY timestamp_ms DESC, status DESC) AS rn,
             count(*) OVER (PARTITION BY job_id, day_start_ms) AS events
      FROM ev)
SELECT job_id, day_start_ms, timestamp_ms, status, CAST(events AS BIGINT) AS events FROM r WHERE rn = 1
