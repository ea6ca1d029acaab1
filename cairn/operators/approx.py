"""Approximate reports: distinct counts, heavy hitters and quantiles.

Distinct counts over sliding windows are built from mergeable HLL sketches
per pane (``gcd(duration, period)``): each pane is sketched once and only the
small sketches fan out to the windows that cover them, instead of every row.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.time import floor_to
from cairn.operators.windows import assign_windows

# lg of the HLL sketch size: 2^12 buckets, about 1.6% standard error.
HLL_LG_K = 12


def _never_empty(key: str) -> Column:
    """The key as text with a letter before it, since sketches skip empty strings."""
    return F.concat(F.lit("k"), F.col(key).cast("string"))


def approx_distinct_per_bucket(df: DataFrame, ts_col: str, key: str, bucket_ms: int,
                               out_start: str, out: str) -> DataFrame:
    """Approximate distinct ``key`` values per ``bucket_ms``-aligned bucket of ``ts_col``."""
    return (df.select(floor_to(F.col(ts_col), bucket_ms).alias(out_start), key)
            .where(F.col(out_start).isNotNull()).groupBy(out_start)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(_never_empty(key), HLL_LG_K)).cast("double").alias(out)))


def approx_distinct_per_window(df: DataFrame, ts_col: str, key: str, duration_ms: int,
                               period_ms: int, out: str) -> DataFrame:
    """Approximate distinct ``key`` values per sliding window, merging pane sketches."""
    pane = gcd(duration_ms, period_ms)
    panes = (df.select(floor_to(F.col(ts_col), pane).alias("pane_ms"), key)
             .groupBy("pane_ms").agg(F.hll_sketch_agg(_never_empty(key), HLL_LG_K).alias("sk")))
    w = assign_windows(panes, "pane_ms", duration_ms, period_ms)
    return (w.groupBy("window_start_ms")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).cast("double").alias(out)))


def heavy_hitters(df: DataFrame, key: str, min_share: float, out: str = "lines") -> DataFrame:
    """Keys holding at least ``min_share`` of the rows with a non-null key, with exact counts.

    Rows are counted per task before the shuffle, so a hot key costs one row a
    task. The total comes from the same counts.
    """
    counts = (df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias(key))
              .groupBy(key).agg(F.count(F.lit(1)).alias(out)))
    total = counts.agg(F.sum(out).alias("_total"))
    return counts.join(F.broadcast(total), F.col(out) >= F.col("_total") * min_share).select(key, out)  # one row


def quantiles(df: DataFrame, value: str, probs: list[float], accuracy: int = 10_000,
              out: str | None = None) -> DataFrame:
    """Approximate quantiles of ``value``: one row per probability, each a data value.

    ``percentile_approx`` keeps a mergeable summary per task; with accuracy
    10,000 the rank error is at most 0.01% of the rows.
    """
    out = out or value
    q = df.agg(F.percentile_approx(value, probs, accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"),
                         F.col("_q").alias(out))
    return q.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.quantile").alias("quantile"), F.col(f"_p.{out}").cast("long").alias(out))
