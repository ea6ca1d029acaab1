SELECT left_value, CAST(sum(CAST(left_value AS BIGINT)) AS BIGINT) AS total FROM left_records GROUP BY left_value
