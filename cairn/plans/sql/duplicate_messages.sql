SELECT job_id, project_id, job_name, job_status, timestamp_ms, workflow_status, create_workflow_job_request,
       CAST(count(*) AS BIGINT) AS copies
FROM job_messages
GROUP BY ALL HAVING count(*) >= 2
