"""Event-time windows over epoch-millisecond columns.

Windows are half-open, ``[start, start + duration)``, with starts at multiples
of ``period`` from the epoch; empty windows yield nothing. Batch jobs assign
windows with integer arithmetic on the epoch milliseconds (each row is copied
to the ``ceil(duration / period)`` starts that cover it); streaming jobs use
Spark's ``window`` on an event-time column (``window_column``) so watermarks
can close windows. When the period exceeds the duration, windows are
tumbling windows of one period that keep only rows with
``t < start + duration``; the rows in the gaps belong to no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.time import floor_to, iso_ms, on_calendar

def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def event_time(ms: Column | str) -> Column:
    """An epoch-millisecond column as event time; null outside the years 1 to 9999."""
    ms = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_millis(on_calendar(ms))


def window_column(ts: Column, duration_ms: int, period_ms: int) -> Column:
    """Spark's window struct for a timestamp column."""
    if period_ms >= duration_ms:
        return F.window(ts, _interval(period_ms))
    return F.window(ts, _interval(duration_ms), _interval(period_ms))


def assign_windows(df: DataFrame, ts_col: str, duration_ms: int, period_ms: int,
                   start: str = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """One row per input row and window containing its ``ts_col`` (epoch ms).

    Adds ``start``/``end`` as epoch milliseconds. Window starts are computed
    on 64-bit integers: the latest start is ``t - pmod(t, period)`` and the
    row is copied to the ``ceil(duration / period)`` starts before it that
    still cover ``t``. Windows with a bound that 64 bits can't hold are left out.
    """
    if duration_ms <= 0 or period_ms <= 0:
        raise ValueError("window duration and period must be positive")
    latest = floor_to(F.col(ts_col), period_ms)
    if period_ms >= duration_ms:
        # One window per row at most; rows in the gaps belong to none.
        out = df.withColumn(start, latest).withColumn(end, F.try_add(latest, F.lit(duration_ms)))
        return out.where(F.col(ts_col) < F.col(end))
    copies = -(-duration_ms // period_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(copies - 1)), lambda k: F.try_subtract(latest, k * F.lit(period_ms)))
    return (df.withColumn(start, F.explode(starts))
            .withColumn(end, F.try_add(F.col(start), F.lit(duration_ms)))
            .where(F.col(ts_col) < F.col(end)))


def window_points(points: DataFrame, duration_ms: int, period_ms: int,
                  ts_col: str = "timestamp_ms") -> DataFrame:
    """The points in each window, ascending with repeats, and the window's last instant.

    All points share one series, so the work is grouped by window alone; each
    window's list is one output row and is combined map-side before the shuffle.
    """
    w = assign_windows(points.select(ts_col), ts_col, duration_ms, period_ms)
    return (w.groupBy("window_end_ms")
            .agg(F.sort_array(F.collect_list(ts_col)).alias("timestamps"))
            .select((F.col("window_end_ms") - 1).alias("max_timestamp"), "timestamps"))


def sort_windows(window_points_df: DataFrame) -> DataFrame:
    """Windows ordered by their last instant (points already ascend within each)."""
    return window_points_df.orderBy("max_timestamp")


def window_point_counts(points: DataFrame, duration_ms: int, period_ms: int,
                        ts_col: str = "timestamp_ms") -> DataFrame:
    """Rows and distinct values per window, without materialising the lists.

    Points are first reduced to panes of ``gcd(duration, period)``: each value
    falls in exactly one pane, so per-pane row and distinct counts add up to
    the window's. Only the (few) pane rows fan out to windows.
    """
    from math import gcd
    pane = gcd(duration_ms, period_ms)
    panes = (points.select(floor_to(F.col(ts_col), pane).alias("pane_ms"), F.col(ts_col))
             .groupBy("pane_ms")
             .agg(F.count(F.lit(1)).alias("points"), F.count_distinct(ts_col).alias("distinct_points")))
    w = assign_windows(panes, "pane_ms", duration_ms, period_ms)
    return (w.groupBy("window_start_ms")
            .agg(F.sum("points").alias("points"), F.sum("distinct_points").alias("distinct_points")))


def window_report(window_points_df: DataFrame, duration_ms: int) -> DataFrame:
    """One text line per window: ``[start, end): t1,t2,...`` with UTC ISO-8601 times.

    Bounds are the true window bounds, ``end = max_timestamp + 1``.
    """
    end = F.col("max_timestamp") + 1
    start = end - F.lit(duration_ms)
    times = F.array_join(F.transform("timestamps", lambda t: iso_ms(t)), ",")
    line = F.concat(F.lit("["), iso_ms(start), F.lit(", "), iso_ms(end), F.lit("): "), times)
    return window_points_df.select("max_timestamp", line.alias("line"))
