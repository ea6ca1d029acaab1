-- Distinct deliveries whose trimmed line is not one JSON object.
WITH l AS (SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM job_log_lines),
bad AS (SELECT line_id, source_file, arrival_ts, line FROM l
        WHERE NOT (coalesce(json_valid(t), false) AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END))
SELECT DISTINCT line_id, source_file, arrival_ts, line FROM bad
