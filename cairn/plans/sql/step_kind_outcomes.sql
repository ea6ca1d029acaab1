WITH requests AS (
  SELECT job_id, create_workflow_job_request::JSON AS request FROM job_messages
  WHERE job_id IS NOT NULL AND CASE WHEN json_valid(create_workflow_job_request)
                                    THEN json_type(create_workflow_job_request) = 'OBJECT' END
), used AS (
  SELECT DISTINCT job_id, step ->> '$.kind' AS kind
  FROM (SELECT job_id, unnest(CAST(request -> '$.job.steps' AS JSON[])) AS step FROM requests)
  WHERE json_type(step -> '$.kind') = 'VARCHAR'
), latest AS (
  SELECT job_id, job_status AS status FROM job_messages
  WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND job_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, job_status DESC) = 1
)
SELECT kind, status, count(*) AS jobs FROM used LEFT JOIN latest USING (job_id) GROUP BY kind, status
