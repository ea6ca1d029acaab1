SELECT job_id,
       list(struct_pack(timestamp_ms := timestamp_ms, status := job_status) ORDER BY timestamp_ms, job_status) AS history,
       CAST(count(*) AS BIGINT) AS events
FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL
GROUP BY job_id
