-- Avro-style JSON per message: every field present, non-null values wrapped by type name.
SELECT '{"project_id":' || CASE WHEN project_id IS NULL THEN 'null' ELSE '{"string":' || to_json(project_id) || '}' END
    || ',"job_id":' || CASE WHEN job_id IS NULL THEN 'null' ELSE '{"string":' || to_json(job_id) || '}' END
    || ',"job_name":' || CASE WHEN job_name IS NULL THEN 'null' ELSE '{"string":' || to_json(job_name) || '}' END
    || ',"job_status":' || CASE WHEN job_status IS NULL THEN 'null' ELSE '{"string":' || to_json(job_status) || '}' END
    || ',"timestamp_ms":' || CASE WHEN timestamp_ms IS NULL THEN 'null' ELSE '{"long":' || CAST(timestamp_ms AS VARCHAR) || '}' END
    || ',"workflow_status":' || CASE WHEN workflow_status IS NULL THEN 'null' ELSE '{"string":' || to_json(workflow_status) || '}' END
    || ',"create_workflow_job_request":' || CASE WHEN create_workflow_job_request IS NULL THEN 'null'
                                            ELSE '{"string":' || to_json(create_workflow_job_request) || '}' END
    || '}' AS json
FROM job_messages
