SELECT job_id, timestamp_ms, status FROM (
  SELECT job_id, timestamp_ms, workflow_status AS status,
         row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, workflow_status DESC) AS rn
  FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL)
WHERE rn = 1
