"""What several text operators share: saved tables, ASCII lower case, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import new_work_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps scan the files, so a lost executor costs no recomputation of
    the steps before, and steps that read the rows twice compute them once.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased. ``lower`` does it where all is ASCII, and faster."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return texts.cast(kind).to_pylist()


def in_row_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """A partition sorted by ``key`` in tables of about ``rows`` rows, cut only between keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield table.slice(0, last).combine_chunks()
            held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node named in ``links(a, b)``.

    ``component`` is the smallest node that can be reached. Large-star and
    small-star steps alternate: each ties the neighbours of a node to their
    smallest member, so paths shorten by about half in a round. A node's
    neighbours are only reduced to their minimum and joined, never gathered,
    so a hub's rows can be split over tasks. The links are written between
    rounds; null ends and loops are ignored.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .filter("a IS NOT NULL AND b IS NOT NULL AND a > b").distinct(), "links")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b")).distinct())
        before = mark
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = saved(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", "m")).filter("a > b").distinct(), "links")
