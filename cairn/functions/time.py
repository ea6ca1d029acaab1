"""Epoch-millisecond arithmetic, exact on 64-bit integers.

Window starts use ``t - pmod(t, size)`` so negative times floor correctly and
no value passes through floating point. Any 64-bit time may occur in the data:
a result that 64 bits can't hold is null or the nearest that they can hold, as
each function says, and never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1
#: The first and last millisecond of the years 1 to 9999.
_CALENDAR = (-62_135_596_800_000, 253_402_300_799_999)


def floor_to(ms: Column, size_ms: int) -> Column:
    """Start of the size-aligned bucket holding ``ms`` (buckets from the epoch); null below 64 bits."""
    return F.try_subtract(ms, F.pmod(ms, F.lit(size_ms)))


def bucket_number(ms: str, size_ms: int) -> Column:
    """Which size-aligned bucket holds the times of column ``ms``, counted from the epoch; never beyond 64 bits."""
    return F.expr(f"{ms} DIV {size_ms} - CAST({ms} % {size_ms} < 0 AS INT)")


def elapsed(since: Column, until: Column) -> Column:
    """``until - since``, or the nearest 64-bit number."""
    beyond = F.when(since < until, F.lit(_GREATEST)).when(since > until, F.lit(_LEAST))
    return F.coalesce(F.try_subtract(until, since), beyond)


def on_calendar(ms: Column) -> Column:
    """``ms`` where it lies in the years 1 to 9999, else null."""
    return F.when(ms.between(*_CALENDAR), ms)


def ts_to_ms(ts: Column) -> Column:
    """A timestamp in epoch milliseconds, rounded down (sub-millisecond digits dropped)."""
    return F.unix_millis(ts)


def iso_ms(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session zone;
    as a plain number outside the years 1 to 9999.

    Built from integer arithmetic (a date plus the milliseconds of its day),
    so no time-zone rules or daylight-saving gaps are involved.
    """
    number, ms = ms.cast("string"), on_calendar(ms)
    day_ms = F.pmod(ms, F.lit(DAY_MS))
    days = ((ms - day_ms) / F.lit(DAY_MS)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string")
    clock = F.format_string("%02d:%02d:%02d.%03d", (day_ms / HOUR_MS).cast("int"),
                            (F.pmod(day_ms, F.lit(HOUR_MS)) / 60_000).cast("int"),
                            (F.pmod(day_ms, F.lit(60_000)) / 1000).cast("int"), F.pmod(day_ms, F.lit(1000)))
    return F.when(ms.isNotNull(), F.concat(date, F.lit("T"), clock, F.lit("Z"))).otherwise(number)
