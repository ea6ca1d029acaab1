SELECT job_id, timestamp_ms, status FROM (
  SELECT job_id, timestamp_ms, job_status AS status,
         row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, job_status DESC) AS rn
  FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL)
WHERE rn = 1
