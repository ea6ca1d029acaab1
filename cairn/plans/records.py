"""Record jobs: typed records, mixed-type tables and Avro record files."""

from __future__ import annotations

import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn import schemas as SC
from cairn.functions.records import from_avro_json
from cairn.operators import joblog as J
from cairn.operators import records as R
from cairn.plans.io import output_dir
from cairn.sources import avro as AV
from cairn.tables import read_table

#: The record types that are read together, with the field that each has.
VALUE_FIELDS = {"records.Left": "left_value", "records.Right": "right_value"}


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "avro_files")


def widen_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.widen_union(read_table(spark, tables_dir, "mixed_records"))


def mixed_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mixed_type_counts(read_table(spark, tables_dir, "mixed_records"))


def sum_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sum_by_record(read_table(spark, tables_dir, "left_records"))


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, "job_messages").select(*SC.MESSAGE_FIELDS)
    return R.records_to_json(msgs, SC.AVRO_JOB_LOG_MESSAGE)


def records_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every message as Avro JSON, then decode it back (a round trip)."""
    encoded = records_to_json(spark, tables_dir)
    decoded = R.records_from_json(encoded, SC.AVRO_JOB_LOG_MESSAGE)
    return decoded.select("job_id", "project_id", "job_name", "job_status", "timestamp_ms",
                          "workflow_status", "create_workflow_job_request")


def job_summary_to_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job summaries exported as Avro JSON text files, one record a line, and loaded back.

    ``job_id`` comes from the loaded records, so a file that doesn't load fails the job.
    """
    out = output_dir(spark, "job_summary_to_json", out_dir)
    summary = J.job_summary(read_table(spark, tables_dir, "job_messages"))
    R.records_to_json(summary, SC.AVRO_JOB_SUMMARY).select("json").write.mode("overwrite").text(out)
    return load_job_summaries(spark, out).select("job_id", "json")


def load_job_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Job summaries from Avro JSON text files: the typed columns, and the text of each in ``json``."""
    lines = spark.read.text(path).select(F.col("value").alias("json"))
    return lines.select(from_avro_json(F.col("json"), SC.AVRO_JOB_SUMMARY).alias("_r"), "json").select("_r.*", "json")


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, "job_messages").select(
        "job_id", "project_id", "job_name", "job_status", "timestamp_ms", "workflow_status",
        "create_workflow_job_request")
    return R.duplicate_records(msgs)


def avro_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AV.inventory(_files(spark, tables_dir))


def avro_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Left records read with the Left reader schema; failed files listed beside."""
    scanned = AV.decode_files(_files(spark, tables_dir), SC.AVRO_LEFT, failures=True)
    return AV.split_scan(scanned, output_dir(spark, "avro_scan", out_dir))


def avro_evolved_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      reader_schema: str = SC.AVRO_PAIR) -> DataFrame:
    """Left-and-right records of any age in their current form; failed files listed beside.

    A file whose records can't be brought into that form fails the job.
    """
    scanned = AV.decode_files(_files(spark, tables_dir), reader_schema, failures=True)
    return AV.split_scan(scanned, output_dir(spark, "avro_evolved_scan", out_dir))


def avro_scan_generic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AV.generic_scan(_files(spark, tables_dir))


def avro_union_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Left and Right records with their type's name; failed files listed beside."""
    scanned = AV.union_scan(_files(spark, tables_dir), VALUE_FIELDS, failures=True)
    return AV.split_scan(scanned, output_dir(spark, "avro_union_scan", out_dir))


def avro_to_json(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record as Avro JSON, written as text files; failed files listed beside."""
    out = output_dir(spark, "avro_to_json", out_dir)
    written = AV.split_scan(AV.avro_json(_files(spark, tables_dir), failures=True), out)
    written.select("json").write.mode("overwrite").text(f"{out}/json")
    return written


def avro_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    codec: str = "deflate") -> DataFrame:
    """Write left_records as Left containers, then read the files back."""
    out = output_dir(spark, "avro_round_trip", out_dir)
    AV.write_avro(read_table(spark, tables_dir, "left_records"), f"{out}/files", SC.AVRO_LEFT, codec)
    return AV.read_avro(spark, f"{out}/files", SC.AVRO_LEFT)


def union_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                files_out: int = 0) -> DataFrame:
    """Left, Right and Left|Right files widened to LeftAndRight records, written as
    at most ``files_out`` Avro files (0: as many as the data has partitions)."""
    out = output_dir(spark, "union_merge", out_dir)
    scanned = AV.split_scan(AV.union_scan(_files(spark, tables_dir), VALUE_FIELDS, failures=True), out)
    mixed = scanned.select("record_type", F.struct("left_value").alias("left"),
                           F.struct("right_value").alias("right"))
    wide = R.widen_union(mixed)
    AV.write_avro(wide, f"{out}/merged", SC.AVRO_LEFT_AND_RIGHT, files=files_out)
    return AV.read_avro(spark, f"{out}/merged", SC.AVRO_LEFT_AND_RIGHT)


def sum_by_record_avro(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Left files → sum by whole record → sums written as Avro files."""
    out = output_dir(spark, "sum_by_record_avro", out_dir)
    records = AV.split_scan(AV.decode_files(_files(spark, tables_dir), SC.AVRO_LEFT, failures=True), out)
    sums = R.sum_by_record(records.select("left_value"))
    AV.write_avro(sums, f"{out}/sums", SC.AVRO_SUM)
    return AV.read_avro(spark, f"{out}/sums", SC.AVRO_SUM)


def job_summary_from_avro(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Job summary over JobLogMessage container files (fields matched by name)."""
    scanned = AV.decode_files(_files(spark, tables_dir), SC.AVRO_JOB_LOG_MESSAGE, failures=True)
    return J.job_summary(AV.split_scan(scanned, output_dir(spark, "job_summary_from_avro", out_dir)))


def avro_schema_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per writer schema: files, files that fail to decode, and records in the good ones.

    Unreadable headers count under a null schema. Useful before changing a
    reader schema: it shows which record types exist and how many are damaged.
    """
    inv = AV.inventory(_files(spark, tables_dir))
    return inv.groupBy("schema_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed_files"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("long").alias("records"))


def upgrade_job_messages(spark: SparkSession, files: DataFrame, out: str, files_out: int = 0) -> DataFrame:
    """Rewrite job message files under version 2 of their schema, as at most
    ``files_out`` Avro files (0: one per partition), and read them back.

    ``files`` comes from a table of file contents or, for a path pattern, from
    ``cairn.sources.avro.read_files``. Files that do not decode to their end are
    listed in ``<out>/failed_files``. A rerun replaces what readers see.
    """
    upgraded = AV.split_scan(AV.decode_files(files, SC.AVRO_JOB_LOG_MESSAGE_2, failures=True), out)
    AV.write_avro(upgraded.drop("file_id"), f"{out}/messages", SC.AVRO_JOB_LOG_MESSAGE_2, files=files_out)
    return AV.read_avro(spark, f"{out}/messages", SC.AVRO_JOB_LOG_MESSAGE_2)


def avro_archive_upgrade(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         pattern: str = "*.avro", files_out: int = 0) -> DataFrame:
    """``upgrade_job_messages`` over the archived files whose path matches ``pattern``."""
    files = _files(spark, tables_dir).where(F.col("path").rlike(fnmatch.translate(pattern)))
    return upgrade_job_messages(spark, files, output_dir(spark, "avro_archive_upgrade", out_dir), files_out)
