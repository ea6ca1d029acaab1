SELECT DISTINCT line_id, source_file, arrival_ts, line FROM job_log_lines
