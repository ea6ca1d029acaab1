-- Jobs created but never reporting a timestamped status.
WITH m AS (SELECT * FROM job_messages WHERE job_id IS NOT NULL),
ev AS (SELECT DISTINCT job_id FROM m WHERE timestamp_ms IS NOT NULL
       AND (job_status IS NOT NULL OR workflow_status IS NOT NULL))
SELECT job_id, min(project_id) AS project_id, CAST(count(*) AS BIGINT) AS create_messages
FROM m WHERE create_workflow_job_request IS NOT NULL AND job_id NOT IN (SELECT job_id FROM ev)
GROUP BY job_id
