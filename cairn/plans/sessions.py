"""Session and windowed-series jobs over ``log_entries`` and ``points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.time import elapsed
from cairn.operators import approx as A
from cairn.operators import sessions as S
from cairn.operators import windows as W
from cairn.plans.io import output_dir
from cairn.sources.avro import read_avro, write_avro
from cairn.schemas import AVRO_WINDOW_POINTS, POINT
from cairn.tables import read_table

HOUR = 3_600_000
DAY = 86_400_000


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_entries")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def build_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.build_session(_entries(spark, tables_dir))


def sliding_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """48-hour windows every hour."""
    return S.windowed_sessions(_entries(spark, tables_dir), 48 * HOUR, HOUR)


def tumbling_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day tumbling windows."""
    return S.windowed_sessions(_entries(spark, tables_dir), DAY, DAY)


def entries_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.entries_by_session(_entries(spark, tables_dir))


def sessions_without_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sessions_without_marker(_entries(spark, tables_dir))


def session_count_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_count_per_window(_entries(spark, tables_dir), 48 * HOUR, HOUR)


def daily_active_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_active_sessions(_entries(spark, tables_dir))


def session_status_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_status_flow(_entries(spark, tables_dir))


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry in each two-hour window, advancing hourly, that contains it."""
    e = _entries(spark, tables_dir)
    return W.assign_windows(e, "timestamp_ms", 2 * HOUR, HOUR)


def approx_distinct_sessions_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_per_window(_entries(spark, tables_dir), "timestamp_ms", "session_id",
                                        48 * HOUR, HOUR, "approx_sessions")


def approx_session_span_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = S.build_session(_entries(spark, tables_dir))
    spans = s.select(elapsed(F.col("start_time"), F.col("end_time")).alias("span_ms"))
    return A.quantiles(spans, "span_ms", [0.5, 0.9, 0.99])


def window_points_of(spark: SparkSession, points: DataFrame, out_dir: str | None = None,
                     duration_ms: int = 2 * HOUR, period_ms: int = HOUR) -> DataFrame:
    """Window points of a points table, written as Avro container files of
    (timestamps array<long>, max_timestamp long) records and read back."""
    wp = W.window_points(points, duration_ms, period_ms)
    out = output_dir(spark, "window_points", out_dir)
    write_avro(wp.select("timestamps", "max_timestamp"), out, AVRO_WINDOW_POINTS)
    return read_avro(spark, out, AVRO_WINDOW_POINTS).select("max_timestamp", "timestamps")


def window_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-hour windows every hour over all points, written as Avro records."""
    return window_points_of(spark, _points(spark, tables_dir), out_dir)


def window_points_from_list(spark: SparkSession, timestamps: list[int], out_dir: str | None = None,
                            duration_ms: int = 2 * HOUR, period_ms: int = HOUR) -> DataFrame:
    """The same job over an in-program list of epoch-millisecond points."""
    pts = spark.createDataFrame([(t,) for t in timestamps], POINT)
    return window_points_of(spark, pts, out_dir, duration_ms, period_ms)


def tumbling_window_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_points(_points(spark, tables_dir), HOUR, HOUR)


def gapped_window_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour windows every two hours; points in the gaps are dropped."""
    return W.window_points(_points(spark, tables_dir), HOUR, 2 * HOUR)


def window_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.window_point_counts(_points(spark, tables_dir), 2 * HOUR, HOUR)


def window_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readable window report, written once as a table and as text ordered by window.

    The text goes to ``<out>/text`` as range-ordered part files (their
    concatenation in name order is the report); the result read back is the
    table in ``<out>/table``.
    """
    wp = W.window_points(_points(spark, tables_dir), 2 * HOUR, HOUR)
    out = output_dir(spark, "window_report", out_dir)
    W.window_report(wp, 2 * HOUR).write.mode("overwrite").parquet(f"{out}/table")
    report = spark.read.parquet(f"{out}/table")
    report.orderBy("max_timestamp").select("line").write.mode("overwrite").text(f"{out}/text")
    return report


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most sessions open at the same moment."""
    return S.peak_open_sessions(S.build_session(_entries(spark, tables_dir)))
