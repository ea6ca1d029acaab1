-- Jobs holding at least 1% of the log lines with a job id, with exact line counts.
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
k AS (SELECT job_id FROM m WHERE job_id IS NOT NULL)
SELECT job_id, CAST(count(*) AS BIGINT) AS lines FROM k GROUP BY job_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM k)
