"""Exact de-duplication by a distributed content sort.

Rows are range-partitioned by sampled splitters and sorted (Spark's external
sort), so equal texts become neighbours; a full comparison with the row before
decides whether a new text begins. The sort key is a short head of the text,
its SHA-256 and the identifier: splitters stay small however long the texts
are, and a text that fills a large part of the corpus is spread over several
tasks. The runs that touch the edge of a task are put together afterwards from
one record per edge.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cairn.llm.common import as_bytes, in_row_slices, lower_ascii, saved
from cairn.session import ship_package

HEAD_CHARS = 32
_TOUCHES_START, _TOUCHES_END = 1, 2
_RUN_COLUMNS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("part", pa.int32()), ("edge", pa.int32()),
                          ("best", pa.int64()), ("size", pa.int64()), ("last", pa.bool_()), ("edge_text", pa.string())])


def group_equal_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its group of equal texts and whether it stays.

    Texts are equal when they are the same after lower-casing A-Z; null counts
    as empty. Columns: ``doc_id``, ``keep_id`` (the row that stays: the
    ``smallest`` or ``largest`` id), ``group_size``, ``kept``, ``text_sha256``
    (of the lower-cased text in UTF-8). A row with a null id stays only if its
    group has no other. Where rows repeat the id that stays, exactly one of
    them is kept. Other columns of ``docs`` are ignored; an empty table gives
    an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    runs = saved(_sorted_by_text(docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text")), keep)
                 .select("doc_id", "text_sha256", "text").mapInArrow(_find_runs, from_arrow_schema(_RUN_COLUMNS)), "equal-texts")

    # A run at the edge of a task goes on in the next one if that begins with the same text.
    pieces = runs.filter("edge_text IS NOT NULL")
    wholes = (pieces.groupBy("edge_text")
              .agg(F.max(F.struct("part", "best")).alias("end"), F.sum("size").alias("whole_size"),
                   F.collect_list(F.struct("part", "edge")).alias("pieces"))
              .select(F.explode("pieces").alias("piece"), "end", "whole_size")
              .select("piece.*", "end", "whole_size"))
    # At most two rows of a few numbers for each task that sorted, so every task can hold them.
    return (runs.join(F.broadcast(wholes), ["part", "edge"], "left")
            .select("doc_id", F.when(F.col("end").isNull(), F.col("best")).otherwise(F.col("end.best")).alias("keep_id"),
                    F.coalesce("whole_size", "size").alias("group_size"),
                    (F.col("last") & F.coalesce(F.col("part") == F.col("end.part"), F.lit(True))).alias("kept"),
                    "text_sha256"))


def _sorted_by_text(docs: DataFrame, keep: str) -> DataFrame:
    """Rows with their digest, range-partitioned and sorted; the row that stays is the last of its equals."""
    ship_package(docs.sparkSession)
    text = lower_ascii(F.coalesce("text", F.lit("")))
    by_id = F.col("doc_id").asc_nulls_first() if keep == "largest" else F.col("doc_id").desc_nulls_first()
    order = [F.col("head").asc(), F.col("text_sha256").asc(), by_id]
    return (docs.withColumns({"text_sha256": F.sha2(text, 256), "head": F.substring(text, 1, HEAD_CHARS)})
            .repartitionByRange(*order).sortWithinPartitions(*order))


def keep_one_of_equal_texts(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that ``group_equal_texts`` keeps, with all their columns.

    The sort carries whole rows, so nothing is joined back to them. Of rows that
    repeat an id and a text, one stays.
    """
    whole = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")),
                                                   F.lit(0).alias("_")).alias("rest"))
    ordered = _sorted_by_text(whole, keep).select("doc_id", "text", "rest", "text_sha256")
    lasts = saved(ordered.select("*", F.lit(0).alias("part"), F.lit(False).alias("first"), F.lit(False).alias("last"))
                  .mapInArrow(_last_of_runs, ordered.withColumns(
                      {"part": F.lit(0), "first": F.lit(False), "last": F.lit(False)}).schema), "distinct-texts")
    # The last text of a task goes on in the next one if that begins with it. One row for each task.
    edges = lasts.filter("first OR last").groupBy("part").agg(
        F.max(F.when(F.col("first"), F.col("text_sha256"))).alias("begins"),
        F.max(F.when(F.col("last"), F.col("text_sha256"))).alias("ends"))
    goes_on = (edges.withColumn("next", F.lead("begins").over(Window.orderBy("part"))).filter("ends = next")
               .select("part", F.lit(True).alias("last")))
    return (lasts.join(F.broadcast(goes_on), ["part", "last"], "left_anti")
            .select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest")[c].alias(c) for c in docs.columns)))


def _last_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last row of each run of equal texts in a sorted partition; the first and the last of these are marked."""
    part, first, held, held_text = TaskContext.get().partitionId(), True, None, None

    def marked(rows: pa.RecordBatch, last: bool) -> pa.RecordBatch:
        nonlocal first
        n = rows.num_rows
        marks = [pa.repeat(pa.scalar(part, pa.int32()), n), pa.array([first and i == 0 for i in range(n)], pa.bool_()),
                 pa.array([last] * n, pa.bool_())]
        first = first and not n
        return pa.RecordBatch.from_arrays([*rows.columns[:4], *marks], rows.schema.names)

    for batch in in_row_slices(batches, 1000):
        texts = [(t or b"").lower() for t in as_bytes(batch.column("text"))]
        if held is not None and held_text != texts[0]:
            yield marked(held, False)
        ends = [i for i, (a, b) in enumerate(zip(texts, texts[1:])) if a != b]
        yield marked(batch.take(pa.array(ends, pa.int64())), False)
        held, held_text = batch.slice(len(texts) - 1), texts[-1]
    if held is not None:
        yield marked(held, True)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition with the facts of their run of equal texts.

    Only the identifiers of a run are held, and one text. ``edge_text`` is set
    on the last row of a run that touches the start or the end of the partition.
    """
    part = TaskContext.get().partitionId()
    rows: list[tuple] = []
    ids: list[int | None] = []
    text, digest, edge = None, None, _TOUCHES_START

    def end_run() -> None:
        ends = [(False, None)] * (len(ids) - 1) + [(True, text if edge else None)]
        rows.extend((i, digest, part, edge, ids[-1], len(ids), *end) for i, end in zip(ids, ends))

    def batch_of_rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RUN_COLUMNS)], _RUN_COLUMNS.names)

    for batch in in_row_slices(batches, 1000):
        for doc_id, sha, now in zip(*(c.to_pylist() for c in batch.columns)):
            if now != text:
                if ids:
                    end_run()
                    edge = 0
                text, digest, ids = now, sha, []
            ids.append(doc_id)
        if len(rows) >= 1000:
            yield batch_of_rows()
            rows.clear()
    if ids:
        edge |= _TOUCHES_END
        end_run()
    if rows:
        yield batch_of_rows()
