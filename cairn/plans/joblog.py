"""Job-log jobs over the ``job_messages`` and ``job_log_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import approx as A
from cairn.operators import joblog as J
from cairn.plans.summary_table import merge_lines, merge_lines_by, read_summary
from cairn.plans.io import output_dir, write_table
from cairn.sources import joblog as L
from cairn.schemas import JOB_SUMMARY, LOG_LINE
from cairn.tables import read_table
from cairn.functions.time import DAY_MS, floor_to


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "job_messages")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.read_log_lines(spark, f"{tables_dir.rstrip('/')}/job_log_lines.parquet")


def workflow_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.workflow_status_events(_messages(spark, tables_dir))


def job_status_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.job_status_events(_messages(spark, tables_dir))


def job_create_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.job_create_events(_messages(spark, tables_dir))


def split_job_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.split_job_log(_messages(spark, tables_dir))


def latest_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.latest_job_status(_messages(spark, tables_dir))


def latest_workflow_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.latest_workflow_status(_messages(spark, tables_dir))


def job_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current summary of every job, written as a Parquet table."""
    return write_table(spark, J.job_summary(_messages(spark, tables_dir)), "job_summary", out_dir)


def job_summary_null_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.job_summary(_messages(spark, tables_dir), null_orphan_ids=True)


def jobs_without_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.jobs_without_create(_messages(spark, tables_dir))


def create_only_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.create_only_jobs(_messages(spark, tables_dir))


def daily_job_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.daily_job_status(_messages(spark, tables_dir))


def job_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.job_status_history(_messages(spark, tables_dir))


def job_status_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.job_status_durations(_messages(spark, tables_dir))


def step_kind_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.step_kind_outcomes(_messages(spark, tables_dir))


def worker_demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.worker_demand_by_hour(_messages(spark, tables_dir))


def parse_job_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_lines(_lines(spark, tables_dir))


def malformed_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.malformed_lines(_lines(spark, tables_dir))


def dedupe_log_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each delivery once, written as a Parquet table."""
    return write_table(spark, L.dedupe_lines(_lines(spark, tables_dir)), "dedupe_log_lines", out_dir)


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.late_lines(_lines(spark, tables_dir))


def summarize_lines(spark: SparkSession, lines: DataFrame, out_dir: str | None = None,
                    name: str = "job_summary_from_log_lines") -> tuple[DataFrame, DataFrame]:
    """Write the summary table and the quarantine of raw lines.

    Returns (summary, quarantine), read back from ``<out>/summary`` and
    ``<out>/quarantine``. The lines are read once for each: a second parse
    costs less than keeping them on the executors' disks.
    """
    out = output_dir(spark, name, out_dir)
    L.malformed_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    J.job_summary(L.parse_lines(lines, keep=[])).write.mode("overwrite").parquet(f"{out}/summary")
    return (spark.read.schema(JOB_SUMMARY).parquet(f"{out}/summary"),
            spark.read.schema(LOG_LINE).parquet(f"{out}/quarantine"))


def job_summary_from_log_lines(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """End to end: raw lines → quarantine + one summary row per job."""
    summary, _ = summarize_lines(spark, _lines(spark, tables_dir), out_dir)
    return summary


def job_summary_from_text_logs(spark: SparkSession, logs_dir: str, out_dir: str | None = None) -> DataFrame:
    """The job summary of the text log files in ``logs_dir``; bad lines go to the quarantine."""
    summary, _ = summarize_lines(spark, L.read_text_logs(spark.read, logs_dir), out_dir, "job_summary_from_text_logs")
    return summary


def _summary_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = L.parse_lines(_lines(spark, tables_dir), keep=[])
    return J.job_summary(messages)


def terminal_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.terminal_status_counts(_summary_from_lines(spark, tables_dir))


def summary_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.summary_by_project(_summary_from_lines(spark, tables_dir))


def job_summary_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       day_by_day: bool = False) -> DataFrame:
    """Merge each UTC arrival day's lines into the summary table.

    The table keeps one change folder per arrival day. Pending days are
    merged in one pass (each line tagged with its arrival day), which writes
    exactly the folders a day-by-day run writes; ``day_by_day`` runs one job
    per day, oldest first, as a daily schedule would. Merging a day again
    replaces only that day's folder and changes nothing. Late lines and
    redeliveries cannot roll a status back, since states only move forward.
    """
    out = output_dir(spark, "job_summary_upsert", out_dir)
    lines = _lines(spark, tables_dir)
    day = floor_to(F.unix_millis("arrival_ts"), DAY_MS)
    if not day_by_day:
        merge_lines_by(out, lines, day)
        return read_summary(spark, out)
    days = sorted(r[0] for r in lines.select(day.alias("d")).distinct().collect())
    for d in days:
        batch = lines.where((F.col("arrival_ts") >= F.timestamp_millis(F.lit(d)))
                            & (F.col("arrival_ts") < F.timestamp_millis(F.lit(d + DAY_MS))))
        merge_lines(out, batch, str(d))
    return read_summary(spark, out)


def _parsed_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_lines(_lines(spark, tables_dir), keep=[]).select("job_id", "timestamp_ms")


def approx_distinct_jobs_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct jobs logging per hour of event time (HLL sketches)."""
    p = _parsed_keyed(spark, tables_dir).where(F.col("job_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    return A.approx_distinct_per_bucket(p, "timestamp_ms", "job_id", 3_600_000, "hour_start_ms", "approx_jobs")


def approx_heavy_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs producing at least 1% of all log lines with a job id, and their line counts."""
    return A.heavy_hitters(_parsed_keyed(spark, tables_dir), "job_id", 0.01, "lines")


def failed_job_log_tails(spark: SparkSession, tables_dir: str, status: str = "JOB_STATE_FAILED", count: int = 10) -> DataFrame:
    """For every job whose latest status is ``status``, the last messages in its log."""
    lines = _lines(spark, tables_dir)
    latest = J.latest_job_status(L.parse_lines(lines, keep=[])).where(F.col("status") == status)
    parsed = L.with_parsed(lines, more=("severity", "message")).where("_ok")
    messages = (parsed.select("line_id", "_m.job_id", L.whole_ms(F.col("_m.timestamp_ms")).alias("timestamp_ms"), "_m.severity", "_m.message")
                .where("job_id IS NOT NULL AND timestamp_ms IS NOT NULL AND message IS NOT NULL"))
    return J.failed_job_tails(latest.select("job_id", F.col("timestamp_ms").alias("failed_ms")), messages, count)


def job_summary_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """When each job had which job and workflow status, written as a table."""
    return write_table(spark, J.job_summary_history(_messages(spark, tables_dir)), "job_summary_history", out_dir)
