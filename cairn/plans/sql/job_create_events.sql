SELECT job_id, project_id FROM job_messages
WHERE job_id IS NOT NULL AND create_workflow_job_request IS NOT NULL
