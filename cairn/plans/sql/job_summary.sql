-- Latest state per job: a three-way outer merge of per-kind reductions.
WITH m AS (SELECT * FROM job_messages WHERE job_id IS NOT NULL),
c AS (SELECT job_id, min(project_id) AS project_id FROM m
      WHERE create_workflow_job_request IS NOT NULL GROUP BY job_id),
j AS (SELECT job_id, timestamp_ms, status FROM (
        SELECT job_id, timestamp_ms, job_status AS status,
               row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, job_status DESC) AS rn
        FROM m WHERE timestamp_ms IS NOT NULL AND job_status IS NOT NULL) WHERE rn = 1),
w AS (SELECT job_id, timestamp_ms, status FROM (
        SELECT job_id, timestamp_ms, workflow_status AS status,
               row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, workflow_status DESC) AS rn
        FROM m WHERE timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL) WHERE rn = 1),
k AS (SELECT job_id FROM c UNION SELECT job_id FROM j UNION SELECT job_id FROM w)
SELECT c.project_id AS project_id, k.job_id AS job_id, CAST(NULL AS VARCHAR) AS job_name,
       CASE WHEN j.job_id IS NULL THEN NULL
            ELSE struct_pack(timestamp_ms := j.timestamp_ms, status := j.status) END AS job_status,
       CASE WHEN w.job_id IS NULL THEN NULL
            ELSE struct_pack(timestamp_ms := w.timestamp_ms, status := w.status) END AS workflow_status
FROM k LEFT JOIN c ON c.job_id = k.job_id LEFT JOIN j ON j.job_id = k.job_id LEFT JOIN w ON w.job_id = k.job_id
