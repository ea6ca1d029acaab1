"""Sessions: per session id (and window), first time, last time and last status.

A group yields a session only when one of its entries opens a session
(``session_start``). ``start_time`` is the earliest entry of the group, even one
before the start entry; ``status`` is the status at the latest entry, ties
going to the greatest status with null lowest.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.keyed import with_next
from cairn.operators.windows import assign_windows
from cairn.functions.time import bucket_number, floor_to

DAY = 86_400_000


def session_aggregates(ts: str, status: str, start: str) -> list[Column]:
    """What a group's session needs of its entries. Results for parts of a group can be merged."""
    return [
        F.min(ts).alias("start_time"),
        F.max(F.struct(F.col(ts).alias("t"), F.col(status).alias("s"))).alias("_last"),
        F.max(F.col(start).cast("int")).alias("_started"),
        F.count(F.lit(1)).alias("entries"),
    ]


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.where(F.col("_started") == 1)
            .select(*keys, F.col("_last.s").alias("status"), "start_time",
                    F.col("_last.t").alias("end_time"), "entries"))


def build_session(entries: DataFrame, key: str = "session_id", ts: str = "timestamp_ms",
                  status: str = "status", start: str = "session_start") -> DataFrame:
    """One session row per id with a start entry, over all its entries."""
    agg = entries.groupBy(key).agg(*session_aggregates(ts, status, start))
    return _finish(agg, [key]).drop("entries")


def windowed_sessions(entries: DataFrame, duration_ms: int, period_ms: int,
                      key: str = "session_id", ts: str = "timestamp_ms", status: str = "status",
                      start: str = "session_start", with_entries: bool = False) -> DataFrame:
    """One session row per (id, window) holding a start entry.

    Entries outside a window do not count for it, so a window's status need
    not be the session's final one. Entries are first reduced to panes of
    ``gcd(duration, period)`` per id (every aggregate here is mergeable), and
    only pane rows fan out to the windows covering them: a busy session
    costs one row per pane instead of ``duration / period`` rows per entry.
    Both steps aggregate partially before their shuffle, so a hot session is
    reduced map-side.
    """
    pane = gcd(duration_ms, period_ms)
    panes = (entries.select(key, ts, status, start, floor_to(F.col(ts), pane).alias("_pane"))
             .groupBy(key, "_pane").agg(*session_aggregates(ts, status, start)))
    out = sessions_of_panes(panes, duration_ms, period_ms, key)
    return out if with_entries else out.drop("entries")


def sessions_of_panes(panes: DataFrame, duration_ms: int, period_ms: int, key: str = "session_id",
                      closed: Column | None = None) -> DataFrame:
    """The sessions of all windows, or of those where ``closed`` holds, from entries reduced to panes.

    ``panes`` has the key, the start of the pane (``_pane``) and ``session_aggregates``
    over its entries.
    """
    # Shuffled by session before the fan-out, the windows' aggregate needs no shuffle of its many rows.
    w = assign_windows(panes.repartition(key), "_pane", duration_ms, period_ms)
    if closed is not None:
        w = w.where(closed)
    agg = w.groupBy(key, "window_start_ms", "window_end_ms").agg(
        F.min("start_time").alias("start_time"), F.max("_last").alias("_last"),
        F.max("_started").alias("_started"), F.sum("entries").alias("entries"))
    return _finish(agg, [key, "window_start_ms", "window_end_ms"]).select(
        key, "window_start_ms", "window_end_ms", "status", "start_time", "end_time", "entries")


def entries_by_session(entries: DataFrame, key: str = "session_id") -> DataFrame:
    """All entries of each session as one sorted list of (timestamp_ms, status, session_start)."""
    return (entries.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("timestamp_ms", "status", "session_start")))
                 .alias("entries"))
            .select(key, "entries", F.size("entries").cast("long").alias("entry_count")))


def sessions_without_marker(entries: DataFrame, key: str = "session_id") -> DataFrame:
    """Session ids none of whose entries opens a session."""
    return (entries.groupBy(key)
            .agg(F.count(F.lit(1)).alias("entries"), F.min("timestamp_ms").alias("first_ms"),
                 F.max("timestamp_ms").alias("last_ms"),
                 F.max(F.col("session_start").cast("int")).alias("_started"))
            .where(F.coalesce(F.col("_started"), F.lit(0)) == 0)
            .drop("_started"))


def session_count_per_window(entries: DataFrame, duration_ms: int, period_ms: int) -> DataFrame:
    """Per window: sessions open in it and their entries inside it."""
    s = windowed_sessions(entries, duration_ms, period_ms, with_entries=True)
    return (s.groupBy("window_start_ms")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("entries").alias("entries")))


def daily_active_sessions(entries: DataFrame, key: str = "session_id") -> DataFrame:
    """Per UTC day: active sessions, sessions with a start entry that day, entries.

    First reduced to one row per (day, session), then counted per day, so no
    distinct aggregate has to hold all ids of a day at once.
    """
    per = (entries.select(floor_to(F.col("timestamp_ms"), DAY).alias("day_start_ms"), key,
                          "session_start")
           .where(F.col("day_start_ms").isNotNull()).groupBy("day_start_ms", key)
           .agg(F.count(F.lit(1)).alias("n"),
                F.max(F.col("session_start").cast("int")).alias("started")))
    return per.groupBy("day_start_ms").agg(
        F.count(F.lit(1)).alias("active_sessions"),
        F.count(F.when(F.col("started") == 1, 1)).alias("started_sessions"),
        F.sum("n").alias("entries"))


def session_status_flow(entries: DataFrame) -> DataFrame:
    """How often one status follows another within sessions, and in how many sessions.

    ``next_status`` is null where a session ends. Entries without a status do not count.
    """
    moves = with_next(entries.where(F.col("status").isNotNull()), "session_id", "timestamp_ms", "status")
    per_session = (moves.groupBy("session_id", "status", F.col("next.status").alias("next_status"))
                   .agg(F.count(F.lit(1)).alias("transitions")))
    return (per_session.groupBy("status", "next_status")
            .agg(F.sum("transitions").alias("transitions"), F.count(F.lit(1)).alias("sessions")))


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """Per day on which a session started, the most that were open at once and when that was first so.

    ``sessions`` has start_time and end_time, both included. A session adds one at
    its start and takes it off after its end. These changes are summed by day, then by
    minute of the day, then within the minute, so that no task has to go through all of them.
    """
    start = sessions.select(F.col("start_time").alias("at"), F.lit(1).alias("change"))
    end = sessions.select(F.try_add("end_time", F.lit(1)).alias("at"), F.lit(-1).alias("change"))
    midnight = sessions.select(floor_to(F.col("start_time"), DAY).alias("at"), F.lit(0).alias("change"))  # what earlier days left open
    moments = (start.union(end).union(midnight).where("at IS NOT NULL").groupBy("at").agg(F.sum("change").alias("change"), F.max("change").alias("_starts"))
               .select("*", bucket_number("at", DAY).alias("day"), bucket_number("at", 60_000).alias("minute")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = (moments.groupBy("day").agg(F.sum("change").alias("change"), F.max("_starts").alias("_starts"))
            .select("day", "_starts", F.coalesce(F.sum("change").over(earlier.orderBy("day")), F.lit(0)).alias("_open")))  # one row a day
    in_day = F.coalesce(F.sum("change").over(earlier.partitionBy("day").orderBy("minute")), F.lit(0))
    in_minute = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    inside = (moments.withColumn("_inside", in_minute)
              .join(minutes.select("minute", in_day.alias("_so_far")), "minute")
              .groupBy("day").agg(F.max(F.struct((F.col("_so_far") + F.col("_inside")).alias("more"), (-1 - F.col("at")).alias("before"))).alias("_peak")))
    return (days.where("_starts > 0").join(inside, "day")
            .select("day", (F.col("_open") + F.col("_peak.more")).alias("peak_sessions"), (-1 - F.col("_peak.before")).alias("peak_ms")))
