"""Concatenate and cut: documents packed into token sequences of a fixed length.

Every document is tokenized once and written with its offset among the tokens of
its task. The tasks' totals, summed in order, then place each document in one
long row of tokens, and cutting that row at every multiple of the sequence
length gives the pieces. No text or token is shuffled, and only the last
sequence can be short.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.common import in_row_slices, saved
from cairn.session import ship_package

SEQUENCE = 1024

#: How byte-level BPE of this vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of white space beyond which a run is encoded apart.
LONG_RUN = 100_000
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE vocabulary: lines of a base64 token and its rank, which is also its id."""

    ranks: bytes
    special: dict[str, int]
    split: str = SPLIT

    def load(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its token ids.

        The split looks ahead after white space and fails on runs of about a
        million characters. Such a run is one piece but for its last character,
        which belongs to a word that follows, so long runs are encoded apart.
        """
        lines = (line.split() for line in self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding("bytes", pat_str=self.split, special_tokens=self.special, mergeable_ranks=ranks)
        unsplit = tiktoken.Encoding("runs", pat_str=r"\s+", special_tokens={}, mergeable_ranks=ranks)
        special = tuple(self.special)

        def encode(text: str) -> np.ndarray:
            parts, done = [], 0
            for run in _SPACE.finditer(text) if len(text) > LONG_RUN else ():
                if run.end() - run.start() > LONG_RUN:
                    last = run.end() == len(text) or text.startswith(special, run.end())
                    end = run.end() if last else run.end() - 1
                    parts += [encoding.encode_to_numpy(text[done:run.start()], allowed_special="all"),
                              unsplit.encode_to_numpy(text[run.start():end])]
                    done = end
            return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], allowed_special="all")])

        return encode


def pack(docs: DataFrame, tokenizer: ByteTokenizer, length: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Pieces of all rows of ``docs(doc_id, text)`` in sequences of ``length`` tokens.

    Each document is followed by ``end_id``, so a null or empty text is that one
    token. A special token's name in a text is read as that token.
    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and
    ``ids`` (little-endian unsigned 32-bit). All sequences but the last are full.
    Ids may be null or repeat; each row is packed. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = shared.value.load(), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in in_row_slices(batches, 500):
            ids = [encode(text or "").astype("<u4").tobytes() + end
                   for text in batch[1].to_pylist()]
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            begins = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.repeat(pa.scalar(part, pa.int32()), len(ids)), pa.array(begins), pa.array(sizes),
                 pa.array(ids, pa.binary())], ["doc_id", "part", "begin", "doc_tokens", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = saved(docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {id_type}, part int, begin long, doc_tokens long, ids binary"), "tokens")

    # One row for each task that tokenized: few enough for one window and for every task.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("part_begin"))
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("begin", F.col("begin") + F.col("part_begin"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("begin"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("begin"), F.col("doc_tokens")) - start
        return F.struct(start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
                        (F.col("begin") + start - sequence * length).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    touched = F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("doc_tokens") - 1) / length))
    return (placed.select("doc_id", "doc_tokens", F.explode(F.transform(touched, piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids"))
