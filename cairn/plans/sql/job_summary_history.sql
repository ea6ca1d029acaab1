-- Per job, the spans in which the latest job status and the latest workflow status stay the same.
WITH e AS (SELECT job_id, timestamp_ms AS t, max(job_status) AS j, max(workflow_status) AS w FROM job_messages
           WHERE job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND (job_status IS NOT NULL OR workflow_status IS NOT NULL)
           GROUP BY job_id, timestamp_ms),
f AS (SELECT job_id, t, last_value(j IGNORE NULLS) OVER past AS j, last_value(w IGNORE NULLS) OVER past AS w FROM e
      WINDOW past AS (PARTITION BY job_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT *, row_number() OVER job = 1 OR j IS DISTINCT FROM lag(j) OVER job OR w IS DISTINCT FROM lag(w) OVER job AS changed
      FROM f WINDOW job AS (PARTITION BY job_id ORDER BY t))
SELECT job_id, t AS valid_from_ms, lead(t) OVER (PARTITION BY job_id ORDER BY t) AS valid_to_ms, j AS job_status, w AS workflow_status
FROM c WHERE changed
