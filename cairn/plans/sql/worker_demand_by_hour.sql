WITH spans AS (
  SELECT job_id, min(timestamp_ms) // 3600000 AS first_hour, max(timestamp_ms) // 3600000 AS last_hour
  FROM job_messages WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY job_id
), requests AS (
  SELECT job_id, create_workflow_job_request::JSON AS request FROM job_messages
  WHERE job_id IS NOT NULL AND CASE WHEN json_valid(create_workflow_job_request)
                                    THEN json_type(create_workflow_job_request) = 'OBJECT' END
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC NULLS LAST, create_workflow_job_request DESC) = 1
), pools AS (
  SELECT job_id, unnest(CAST(request -> '$.job.environment.worker_pools' AS JSON[])) AS pool FROM requests
), hours AS (
  SELECT job_id, unnest(range(first_hour, last_hour + 1)) * 3600000 AS hour_start_ms FROM spans
)
SELECT hour_start_ms, pool ->> '$.machine_type' AS machine_type, count(DISTINCT job_id) AS jobs,
       CAST(sum(coalesce(CAST(pool ->> '$.num_workers' AS BIGINT), 0)) AS BIGINT) AS workers
FROM hours JOIN pools USING (job_id) GROUP BY 1, 2
