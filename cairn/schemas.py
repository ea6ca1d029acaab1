"""Fixed record schemas. None is inferred from data."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# A (timestamp, status) pair, the value of a latest-status column.
STATUS = T.StructType([
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("status", T.StringType()),
])

# A typed job log message, the output of parsing one log line.
JOB_LOG_MESSAGE = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("job_status", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("workflow_status", T.StringType()),
    T.StructField("create_workflow_job_request", T.StringType()),
])

MESSAGE_FIELDS = [f.name for f in JOB_LOG_MESSAGE.fields]

# One current row per job.
JOB_SUMMARY = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("job_status", STATUS),
    T.StructField("workflow_status", STATUS),
])

# A raw delivery of one JSON log line.
LOG_LINE = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

LOG_ENTRY = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("session_start", T.BooleanType()),
    T.StructField("timestamp_ms", T.LongType()),
])

SESSION = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
])

POINT = T.StructType([T.StructField("timestamp_ms", T.LongType())])

WINDOW_POINTS = T.StructType([
    T.StructField("timestamps", T.ArrayType(T.LongType())),
    T.StructField("max_timestamp", T.LongType()),
])

LEFT = T.StructType([T.StructField("left_value", T.IntegerType())])
RIGHT = T.StructType([T.StructField("right_value", T.IntegerType())])
LEFT_AND_RIGHT = T.StructType([
    T.StructField("left", LEFT),
    T.StructField("right", RIGHT),
])

FILE_PAIR = T.StructType([
    T.StructField("server", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("dest_path", T.StringType()),
])

# Avro writer schemas of the record types above, as JSON text.
AVRO_LEFT = ('{"type": "record", "name": "Left", "namespace": "records", '
             '"fields": [{"name": "left_value", "type": "int"}]}')
AVRO_RIGHT = ('{"type": "record", "name": "Right", "namespace": "records", '
              '"fields": [{"name": "right_value", "type": "int"}]}')
AVRO_LEFT_AND_RIGHT = ('{"type": "record", "name": "LeftAndRight", "namespace": "records", '
                       '"fields": [{"name": "left", "type": ' + AVRO_LEFT + '}, '
                       '{"name": "right", "type": ' + AVRO_RIGHT + '}]}')
AVRO_JOB_LOG_MESSAGE = (
    '{"type": "record", "name": "JobLogMessage", "namespace": "records.jobs", "fields": ['
    + ", ".join(
        '{"name": "%s", "type": ["null", "%s"], "default": null}'
        % (f.name, "long" if isinstance(f.dataType, T.LongType) else "string")
        for f in JOB_LOG_MESSAGE.fields)
    + "]}")
AVRO_JOB_SUMMARY = json.dumps({"type": "record", "name": "JobSummary", "namespace": "records.jobs", "fields": [
    *({"name": name, "type": ["null", "string"], "default": None} for name in ("project_id", "job_id", "job_name")),
    *({"name": name, "default": None, "type": ["null", {"type": "record", "name": kind, "fields": [
        {"name": "timestamp_ms", "type": "long"}, {"name": "status", "type": "string"}]}]}
      for name, kind in (("job_status", "JobStatus"), ("workflow_status", "WorkflowStatus")))]})
AVRO_WINDOW_POINTS = (
    '{"type": "record", "name": "WindowPoints", "namespace": "sessions", "fields": ['
    '{"name": "timestamps", "type": {"type": "array", "items": "long"}}, '
    '{"name": "max_timestamp", "type": "long"}]}')
AVRO_SUM = ('{"type": "record", "name": "LeftSum", "namespace": "records", "fields": ['
            '{"name": "left_value", "type": "int"}, {"name": "total", "type": "long"}]}')

# The next version of the job log message: without the unused job name, and with
# a shorter name for the create request.
AVRO_JOB_LOG_MESSAGE_2 = json.dumps({"type": "record", "name": "JobLogMessage", "namespace": "records.jobs", "fields": [
    {"name": "project_id", "type": ["null", "string"], "default": None},
    {"name": "job_id", "type": ["null", "string"], "default": None},
    {"name": "job_status", "type": ["null", "string"], "default": None},
    {"name": "timestamp_ms", "type": ["null", "long"], "default": None},
    {"name": "workflow_status", "type": ["null", "string"], "default": None},
    {"name": "create_request", "type": ["null", "string"], "default": None, "aliases": ["create_workflow_job_request"]},
    {"name": "schema_version", "type": "int", "default": 2}]})

# The current form of the left-and-right record: clearer names, wider numbers, and where each record came from.
AVRO_PAIR = json.dumps({"type": "record", "name": "Pair", "namespace": "records", "aliases": ["LeftAndRight"], "fields": [
    {"name": "right_side", "aliases": ["right"], "type": {
        "type": "record", "name": "RightSide", "aliases": ["Right"], "fields": [
            {"name": "unit", "type": "string", "default": "count"},
            {"name": "value", "type": "double", "aliases": ["right_value"]}]}},
    {"name": "left", "type": {"type": "record", "name": "Left", "fields": [{"name": "left_value", "type": "long"}]}},
    {"name": "origin", "default": {"system": "archive", "version": 1}, "type": {
        "type": "record", "name": "Origin", "fields": [
            {"name": "system", "type": "string"}, {"name": "version", "type": "int"}]}}]})
