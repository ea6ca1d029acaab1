-- Jobs per project and how many have each status kind.
WITH l AS (SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM job_log_lines),
p AS (SELECT *, coalesce(json_valid(t), false) AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM l),
m AS (SELECT line_id, source_file, arrival_ts, line, ok,
             json_extract_string(t, '$.project_id') AS project_id,
             json_extract_string(t, '$.job_id') AS job_id,
             CAST(NULL AS VARCHAR) AS job_name,
             json_extract_string(t, '$.job_status') AS job_status,
             CASE WHEN json_type(t, '$.timestamp_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(t, '$.timestamp_ms')) AS DECIMAL(38, 9))) AS BIGINT)
             END AS timestamp_ms,
             json_extract_string(t, '$.workflow_status') AS workflow_status,
             json_extract_string(t, '$.create_workflow_job_request') AS create_workflow_job_request
      FROM p WHERE ok),
s AS (SELECT * FROM m WHERE job_id IS NOT NULL),
c AS (SELECT job_id, min(project_id) AS project_id FROM s
      WHERE create_workflow_job_request IS NOT NULL GROUP BY job_id),
j AS (SELECT job_id, timestamp_ms, status FROM (
        SELECT job_id, timestamp_ms, job_status AS status,
               row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, job_status DESC) AS rn
        FROM s WHERE timestamp_ms IS NOT NULL AND job_status IS NOT NULL) WHERE rn = 1),
w AS (SELECT job_id, timestamp_ms, status FROM (
        SELECT job_id, timestamp_ms, workflow_status AS status,
               row_number() OVER (PARTITION BY job_id ORDER BY timestamp_ms DESC, workflow_status DESC) AS rn
        FROM s WHERE timestamp_ms IS NOT NULL AND workflow_status IS NOT NULL) WHERE rn = 1),
k AS (SELECT job_id FROM c UNION SELECT job_id FROM j UNION SELECT job_id FROM w),
summary AS (
SELECT c.project_id AS project_id, k.job_id AS job_id, CAST(NULL AS VARCHAR) AS job_name,
       CASE WHEN j.job_id IS NULL THEN NULL
            ELSE struct_pack(timestamp_ms := j.timestamp_ms, status := j.status) END AS job_status,
       CASE WHEN w.job_id IS NULL THEN NULL
            ELSE struct_pack(timestamp_ms := w.timestamp_ms, status := w.status) END AS workflow_status
FROM k LEFT JOIN c ON c.job_id = k.job_id LEFT JOIN j ON j.job_id = k.job_id LEFT JOIN w ON w.job_id = k.job_id)
SELECT project_id, CAST(count(*) AS BIGINT) AS jobs, CAST(count(workflow_status) AS BIGINT) AS with_workflow_status, CAST(count(job_status) AS BIGINT) AS with_job_status FROM summary GROUP BY project_id
