-- Each keyed message routed to every output it qualifies for.
SELECT 'workflow' AS output, job_id, CAST(NULL AS VARCHAR) AS project_id, timestamp_ms, workflow_status AS status
FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL
UNION ALL
SELECT 'job', job_id, NULL, timestamp_ms, job_status
FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL
UNION ALL
SELECT 'create', job_id, project_id, NULL, NULL
FROM job_messages WHERE job_id IS NOT NULL AND create_workflow_job_request IS NOT NULL
