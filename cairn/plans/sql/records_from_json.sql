-- Encoding then decoding returns the messages unchanged.
SELECT job_id, project_id, job_name, job_status, timestamp_ms, workflow_status, create_workflow_job_request
FROM job_messages
