-- Writing and reading back returns the records unchanged.
SELECT left_value FROM left_records
