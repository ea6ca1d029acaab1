SELECT record_type, CAST(count(*) AS BIGINT) AS records,
       record_type IN ('records.Left', 'records.Right') AS kept,
       CAST(count(*) FILTER (WHERE (record_type = 'records.Left' AND "left" IS NULL)
                             OR (record_type = 'records.Right' AND "right" IS NULL)) AS BIGINT) AS missing_branch
FROM mixed_records GROUP BY record_type
