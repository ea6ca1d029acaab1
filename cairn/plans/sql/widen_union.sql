SELECT struct_pack(left_value := CAST(CASE WHEN record_type = 'records.Left' THEN "left".left_value ELSE -1 END AS INTEGER)) AS "left",
       struct_pack(right_value := CAST(CASE WHEN record_type = 'records.Right' THEN "right".right_value ELSE -1 END AS INTEGER)) AS "right"
FROM mixed_records WHERE record_type IN ('records.Left', 'records.Right')
