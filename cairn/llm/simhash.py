"""SimHash near-duplicate groups, compared with bit-sliced counters.

Each text gets a 64-bit fingerprint. Two fingerprints within the radius agree
in at least two of ``radius + 2`` bit fields, so candidates meet under the keys
made of two fields; no pair is missed. Within a key, fingerprints are stored as
bit planes, 64 to a machine word: one operation updates 64 distances, carry-save
adders count differing bits, and words in which every distance has passed the
radius are dropped before the remaining planes are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.common import as_bytes, connected_components, saved, whole_groups
from cairn.session import ship_package

BITS = 64
#: Fingerprints under one key that a task compares at once; larger keys are split into tiles of pairs.
TILE = 20_000
_SLICE = 1 << 15
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z is lower-cased, words are separated by ASCII white space. A bit is set
    if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(42)), "<u8", n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs(doc_id, text)``; a null text counts as empty."""
    ship_package(docs.sparkSession)

    def each(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.array([fingerprint(t or b"", shingle) for t in as_bytes(batch)], np.uint64)
            yield pa.array(found.view(np.int64))

    return docs.select("doc_id", F.arrow_udf(each, "long")("text").alias("fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` that can be reached over
    links, the document's own included. Texts without words share fingerprint
    zero. A row with a null ``doc_id`` links nothing and belongs to the group of
    its fingerprint, if any. Repeated rows and ids give repeated result rows.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    # Copies share a fingerprint, so only distinct ones are compared, each named by its smallest document.
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(near_links(distinct, radius))
    named = (distinct.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` that join all nodes of ``distinct(fingerprint, node)`` within ``radius`` bits.

    Nodes within the radius are connected over the links, but not every such
    pair is listed: each task returns only as many links as hold its groups
    together. Nodes are unique; null nodes are ignored.
    """
    ship_package(distinct.sparkSession)
    keys = F.explode(F.array(*_field_pairs(F.col("fingerprint"), radius)))
    rows = (distinct.filter("node IS NOT NULL").select("fingerprint", "node", keys.alias("key"))
            .withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1"))
    # A key with many fingerprints is cut into parts; each pair of parts is a tile of its own.
    parts = F.ceil(F.col("n") / TILE)
    large = (rows.filter(F.col("n") > TILE)
             .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
             .select("fingerprint", "node", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("key")).repartition("key").sortWithinPartitions("key"))
    small = rows.filter(F.col("n") <= TILE).select("fingerprint", "node", "key")  # sorted by key by the window

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", 200_000):
            node = table["node"].to_numpy()
            label = _join_close(table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), radius)
            tied = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], ["a", "b"])

    return small.mapInArrow(compare, "a long, b long").union(large.mapInArrow(compare, "a long, b long"))


def _field_pairs(bits: Column, radius: int) -> list[Column]:
    """A number for each pair of bit fields: which pair it is, and what the fields hold."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    fields = [(F.shiftrightunsigned(bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1)), b - a)
              for a, b in zip(edges, edges[1:])]
    return [F.xxhash64(F.lit(i), x, y) for i, ((x, _), (y, _)) in enumerate(combinations(fields, 2))]


def _join_close(key: np.ndarray, bits: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row it is tied to over pairs of the same key within ``radius``."""
    label = np.arange(len(key))
    for a, b in close_pairs(key, bits, radius):
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label


def close_pairs(key: np.ndarray, bits: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows with the same ``key`` whose ``bits`` differ in at most ``radius`` places.

    ``key`` is sorted. Rows are packed 64 to a word in each bit plane; a unit is
    one row against one word of later rows.
    """
    n = len(key)
    if n < 2:
        return
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = bits
    planes = np.stack([np.packbits(((padded >> np.uint64(b)) & np.uint64(1)).astype(np.uint8), bitorder="little")
                       .view("<u8") for b in range(BITS)])
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    end = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n]))  # after the last row of the same key
    row = np.arange(n)
    first, units = (row + 1) // 64, np.where(end > row + 1, (end - 1) // 64 - (row + 1) // 64 + 1, 0)
    total = np.cumsum(units)
    for start in range(0, int(total[-1]), _SLICE):
        unit = np.arange(start, min(start + _SLICE, int(total[-1])))
        p = np.searchsorted(total, unit, side="right")
        word = first[p] + unit - (total[p] - units[p])
        low = np.clip(p + 1 - word * 64, 0, 63).astype(np.uint64)
        high = np.clip(word * 64 + 64 - end[p], 0, 63).astype(np.uint64)
        near = (_ALL << low) & (_ALL >> high)
        p, word, near = _within(planes, bits, p, word, near, radius)
        unit, bit = np.nonzero(np.unpackbits(near.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        if len(unit):
            yield p[unit], word[unit] * 64 + bit


def _within(planes: np.ndarray, bits: np.ndarray, p: np.ndarray, word: np.ndarray, near: np.ndarray,
            radius: int) -> tuple[np.ndarray, ...]:
    """The units that still hold a near row after all planes, with those rows' bits in ``near``.

    The vertical counters start so that they overflow at ``radius + 1``.
    """
    width = max(1, (radius + 1).bit_length())
    start = (1 << width) - radius - 1
    counters = [np.full(len(p), _ALL if start >> i & 1 else 0, np.uint64) for i in range(width)]
    value = bits[p]
    for b in range(0, BITS, 2):
        x, y = (planes[i][word] ^ (np.uint64(0) - (value >> np.uint64(i) & np.uint64(1))) for i in (b, b + 1))
        half = counters[0] ^ x
        carry = (counters[0] & x) | (half & y)
        counters[0] = half ^ y
        for i in range(1, width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        near = near & ~carry
        if b % 8 == 6:
            left = near != 0
            if left.sum() < 0.7 * len(left) or b == BITS - 2:
                p, word, near, value = p[left], word[left], near[left], value[left]
                counters = [c[left] for c in counters]
    return p, word, near
