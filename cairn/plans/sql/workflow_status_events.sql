SELECT job_id, timestamp_ms, workflow_status AS status FROM job_messages
WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL
