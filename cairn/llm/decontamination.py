"""Benchmark decontamination by a prefix-filtered join on word windows.

A benchmark item is cut into windows of consecutive words, and a document is
searched for exact occurrences of any window. Windows and documents are sets of
short shingles. As a whole window must occur, one shingle of it is prefix enough:
the one that is rarest in the corpus. Documents are joined on those shingles
only; a candidate must leave room for the window around the shingle's position
(length and position bounds) and is then compared word by word.

The benchmark is the side that every task holds. It is taken in blocks of a
bounded size, so a large collection of benchmarks costs more passes, not memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import as_bytes
from cairn.session import ship_package

WINDOW = 13
SHINGLE = 3
#: Text of the benchmark searched for in one pass. It also keeps three word numbers within 63 bits.
BLOCK_BYTES = 2 << 20

#: Word bytes stay (A-Z in lower case), all others separate: ASCII digits and letters, and all of UTF-8 beyond ASCII.
_WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                    for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


@dataclass
class _Windows:
    """The windows of a block of items, as numbers of a shared vocabulary (0: a word of no item)."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    #: Windows by length: one row of word numbers each, and the positions in ``items`` that hold it.
    windows: dict[int, np.ndarray] = field(default_factory=dict)
    holders: dict[int, list[list[int]]] = field(default_factory=dict)
    items: list[str] = field(default_factory=list)
    #: By window length: sorted codes of the prefix shingles, with the window and the offset of each.
    prefixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def codes(self, words: np.ndarray, length: int) -> np.ndarray:
        """A number for the shingle that begins at each word; 0 where it has a word of no item."""
        size, n = min(SHINGLE, length), len(words) - min(SHINGLE, length) + 1
        if n <= 0:
            return np.zeros(0, np.int64)
        code, inside = np.zeros(n, np.int64), np.ones(n, bool)
        for i in range(size):
            part = words[i:i + n]
            code = code * (len(self.vocabulary) + 1) + part
            inside &= part > 0
        return np.where(inside, code, 0)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        known = self.vocabulary
        return np.fromiter((known.get(w, 0) for w in words), np.int64, len(words))


def _read_windows(items: list[tuple[str, bytes]], window: int) -> _Windows:
    block = _Windows()
    found: dict[int, dict[tuple, list[int]]] = defaultdict(lambda: defaultdict(list))
    for item_id, text in items:
        words = words_of(text)
        if not words:
            continue
        numbers = tuple(block.vocabulary.setdefault(w, len(block.vocabulary) + 1) for w in words)
        length = min(window, len(numbers))
        for i in range(len(numbers) - length + 1):
            held = found[length][numbers[i:i + length]]
            if not held or held[-1] != len(block.items):
                held.append(len(block.items))
        block.items.append(item_id)
    for length, windows in found.items():
        block.windows[length] = np.array(list(windows), np.int64).reshape(-1, length)
        block.holders[length] = list(windows.values())
    return block


def _choose_prefixes(block: _Windows, frequency: dict[int, dict[int, int]]) -> None:
    """Index each window under its shingle with the fewest occurrences in the corpus."""
    for length, windows in block.windows.items():
        shingles = np.stack([block.codes(w, length) for w in windows])
        seen = frequency.get(min(SHINGLE, length), {})
        counts = np.array([[seen.get(c, 0) for c in row] for row in shingles.tolist()])
        offset = counts.argmin(1)
        code = shingles[np.arange(len(windows)), offset]
        order = np.argsort(code, kind="stable")
        block.prefixes[length] = code[order], order, offset[order]


def _occurrences(block: _Windows, words: np.ndarray) -> tuple[int, set[int]]:
    """Which words lie in an occurrence of a window (a mask), and the items whose windows occur."""
    hit, items = np.zeros(len(words) + 1, np.int64), set()
    for length, (codes, window, offset) in block.prefixes.items():
        own = block.codes(words, length)
        low = np.searchsorted(codes, own, "left")
        n = np.where(own != 0, np.searchsorted(codes, own, "right") - low, 0)
        if not n.any():
            continue
        at = np.repeat(np.arange(len(own)), n)
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        start = at - offset[entry]
        fits = (start >= 0) & (start + length <= len(words))
        start, entry = start[fits], entry[fits]
        for i in range(0, len(start), 100_000):
            begin, which = start[i:i + 100_000], window[entry[i:i + 100_000]]
            same = (words[begin[:, None] + np.arange(length)] == block.windows[length][which]).all(1)
            np.add.at(hit, begin[same], 1)
            np.add.at(hit, begin[same] + length, -1)
            for w in np.unique(which[same]).tolist():
                items.update(block.holders[length][w])
    return np.cumsum(hit[:-1]) > 0, items


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                        column: str = "benchmark") -> DataFrame:
    """Every row of ``docs`` with a struct ``column`` (n_words, n_hit, item_ids).

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z in lower case. ``items(item_id, text)`` are cut into windows of
    ``window`` words; an item with fewer words is one window. ``n_hit`` counts
    the document's words inside any occurrence of a window, ``item_ids`` lists
    the items whose windows occur, as sorted strings. Null and empty texts have
    no words, items with a null id are ignored, and repeated rows count alike.
    A column that already has the name is replaced; others stay as they are.
    """
    spark = docs.sparkSession
    ship_package(spark)
    named = items.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    results = docs.withColumn(column, F.lit(None).cast(_FOUND))
    for i in range(blocks):
        own = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) if blocks > 1 else named
        block = _read_windows([(r[0], r[1].encode()) for r in own.orderBy("item_id", "text").collect()], window)
        _choose_prefixes(block, _corpus_frequency(docs, block))
        results = results.withColumn(column, _search(spark.sparkContext.broadcast(block))("text", column))
    found = F.col(column)
    return results.withColumn(column, F.struct(
        found["n_words"].alias("n_words"), found["n_hit"].alias("n_hit"),
        F.array_sort(F.array_distinct(found["item_ids"])).alias("item_ids")))


_FOUND = "struct<n_words:bigint,n_hit:bigint,item_ids:array<string>,hit:binary>"


def _search(shared):
    """A column function that adds what a block finds in a text to what earlier blocks found."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        block = shared.value
        for texts, before in batches:
            rows = []
            for text, earlier in zip(as_bytes(texts), before.to_pylist()):
                words = words_of(text)
                hit, found = _occurrences(block, block.numbers(words))
                ids = [block.items[i] for i in found]
                if earlier:
                    ids += earlier["item_ids"]
                    if earlier["hit"]:
                        hit = hit | np.unpackbits(np.frombuffer(earlier["hit"], np.uint8), count=len(words)).astype(bool)
                rows.append((len(words), int(hit.sum()), ids, np.packbits(hit).tobytes() if hit.any() else None))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["n_words", "n_hit", "item_ids", "hit"])

    return F.arrow_udf(search, _FOUND)


def _corpus_frequency(docs: DataFrame, block: _Windows) -> dict[int, dict[int, int]]:
    """Occurrences of the block's shingles in all texts, by shingle size; absent ones count 0."""
    by_size: dict[int, np.ndarray] = {}
    for length, windows in block.windows.items():
        own = np.unique(np.concatenate([block.codes(w, length) for w in windows]))
        size = min(SHINGLE, length)
        by_size[size] = np.union1d(by_size.get(size, own), own)
    if not by_size:
        return {}
    shared = docs.sparkSession.sparkContext.broadcast((block, by_size))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sizes = shared.value
        totals = {size: np.zeros(len(codes), np.int64) for size, codes in sizes.items()}
        for batch in batches:
            words = own.numbers([w for text in as_bytes(batch[0]) for w in [*words_of(text), b""]])
            for size, codes in sizes.items():
                found = own.codes(words, size)
                found = found[found != 0]
                at = np.minimum(np.searchsorted(codes, found), len(codes) - 1)
                totals[size] += np.bincount(at[codes[at] == found], minlength=len(codes))
        for size, n in totals.items():
            some = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(size, pa.int32()), len(some)),
                                              pa.array(sizes[size][some]), pa.array(n[some])], ["size", "code", "n"])

    counted = docs.select("text").mapInArrow(count, "size int, code long, n long")
    frequency: dict[int, dict[int, int]] = defaultdict(dict)
    for size, code, n in counted.groupBy("size", "code").agg(F.sum("n")).collect():  # shingles of the block only
        frequency[size][code] = n
    return frequency


def is_contaminated(found: Column, share: int = 20) -> Column:
    """Whether at least one in ``share`` of a text's words is benchmark text."""
    return (found["n_hit"] > 0) & (found["n_hit"] * share >= found["n_words"])
