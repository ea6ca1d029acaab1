"""Removal of repeated byte strings with merged Burrows-Wheeler transforms.

Every byte covered by a string of ``length`` bytes that also starts earlier in
the corpus goes. Each string has an anchor, the short substring with the least
hash in it, and equal strings have equal anchors, so the strings of one anchor
can be compared apart from all others:

1. Neighbouring strings with the same anchor form a segment. Segments are first
   compared by digest, which settles exact copies without moving any text.
2. Where an anchor has different segments, their texts are brought together and
   put into shards. Each shard's suffixes are sorted into a Burrows-Wheeler
   transform. The transforms are merged by refining their interleaving: a pass
   reads all transforms in the current order and sorts by the symbol read, so
   the order holds for one more symbol. Blocks of suffixes that are still
   together after ``length`` bytes are the repeated intervals.

A symbol is ``SYMBOL`` bytes, not one, so a merge takes few passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.common import as_bytes, in_row_slices, saved, whole_groups
from cairn.session import ship_package

LENGTH = 100
ANCHOR = 24
SYMBOL = 25
#: Anchors with more different segments have their strings compared by digest, which any number of tasks can share.
MANY_SEGMENTS = 20_000
_ANCHORS_HELD = 200_000
_SHARD_SEGMENTS = 1000
_MERGED_SEGMENTS = 6000
_POSITION = np.uint64((1 << 28) - 1)

_SEGMENT = "key long, digest long, doc_id long, row long, start long, size int, settled boolean"


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(", ")]


def _mix(data: bytes, parts: int) -> np.ndarray:
    """A hash of the ``8 * parts`` bytes from each position on."""
    n = len(data) - 8 * parts + 1
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    total = np.zeros(n, np.uint64)
    for i in range(parts):
        total = (total + eight[8 * i:8 * i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total


def segments_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and end of each segment: the strings of ``length`` bytes that share an anchor."""
    none = np.zeros(0, np.int64)
    if len(text) < length:
        return none, none, none
    hashes = _mix(text, ANCHOR // 8)
    # The place is in the low bits, so of equal hashes the first is the least.
    least = (hashes & ~_POSITION) | (np.arange(len(hashes), dtype=np.uint64) & _POSITION)
    wide, done = length - ANCHOR + 1, 1
    while done < wide:
        step = min(done, wide - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    new = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = new + ((least[new] - new.astype(np.uint64)) & _POSITION).astype(np.int64)
    return hashes[at].view(np.int64), new, np.r_[new[1:], len(least)] - 1 + length


def _sorted_segments(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Key, digest, document, row, start and size by group of equal segments, earliest first; where groups begin."""
    order = np.lexsort(columns[4::-1])
    columns = [c[order] for c in columns]
    key, digest = columns[:2]
    return columns, np.r_[True, (key[1:] != key[:-1]) | (digest[1:] != digest[:-1])][:len(key)]


def _joined(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each row, with those that touch or overlap made one.

    A text of one repeated phrase has a span at almost every byte.
    """
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    ahead = np.cumsum(np.r_[False, row[1:] != row[:-1]][:len(row)]) << 40  # keeps rows apart
    reach = np.maximum.accumulate(end + ahead)
    first = np.flatnonzero(np.r_[True, (start + ahead)[1:] > reach[:-1]][:len(row)])
    last = np.r_[first[1:], len(row)][:len(first)] - 1
    return row[first], start[first], (reach - ahead)[last]


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], _names(schema))


def _digests(rows: Iterator[tuple[int, int, list]]) -> Iterator[pa.RecordBatch]:
    """Segments of many texts. Of equal ones met together only the earliest goes on; the others are settled."""
    held: list[list[np.ndarray]] = []

    def release() -> Iterator[pa.RecordBatch]:
        if held:
            columns, first = _sorted_segments([np.concatenate(c) for c in zip(*held)])
            again = [c[~first] for c in columns[3:]]
            row, start, end = _joined(again[0], again[1], again[1] + again[2])
            none, settled = np.zeros(len(row), np.int64), [False] * int(first.sum()) + [True] * len(row)
            # Settled spans are named by their row, so that one task joins what is left of a row's.
            both = [np.r_[c[first], s].astype(c.dtype) for c, s in zip(columns, (row, none, none, row, start, end - start))]
            yield _batch([*both[:5], both[5].astype(np.int32), pa.array(settled, pa.bool_())], _SEGMENT)
            held.clear()

    total = 0
    for doc_id, row, (key, digest, start, size) in rows:
        n = len(key)
        held.append([key, digest, np.full(n, doc_id), np.full(n, row), start, size])
        total += n
        if total >= _ANCHORS_HELD:
            yield from release()
            total = 0
    yield from release()


def _digest(text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each whole segment, whose key only stands for its anchor."""
    return np.array([xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64).view(np.int64)


_FOUND = "row long, start long, end long, key long, many boolean"


def _settle(many: int, rows: int):
    """Repeated segments, and with their ``key`` the first of each kind where an anchor has several.

    Segments come sorted by key and digest and are read about ``rows`` at a time.
    Of an anchor that may go on, the first of each kind is held. Once it has more
    than ``many`` kinds they are passed on, and only the latest kind is held.
    """
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 6
        passed_on = held[0]  # the anchor held, if it has more than ``many`` kinds
        for table in _tables(batches, rows):
            settled = table["settled"].to_numpy()
            columns = [table[c].to_numpy() for c in _names(_SEGMENT)[:6]]
            done = [c[settled] for c in columns]
            columns, first = _sorted_segments([np.r_[h, c[~settled]] for h, c in zip(held, columns)])
            row, start, size = (np.r_[d, c[~first]] for d, c in zip(done[3:], columns[3:]))
            row, start, end = _joined(row, start, start + size)
            yield _batch([row, start, end, pa.nulls(len(row), pa.int64()), np.zeros(len(row), bool)], _FOUND)
            columns = [c[first] for c in columns]
            key = columns[0]
            kinds = np.unique(key, return_counts=True)[1]
            kinds = np.repeat(kinds, kinds)
            crowded = (kinds > many) | np.isin(key, passed_on)
            hold = (key == key[-1:]) & ~crowded
            hold[-1:] = True
            several = ~hold & ((kinds > 1) | crowded)
            yield _kinds([c[several] for c in columns], crowded[several])
            held, passed_on = [c[hold] for c in columns], key[-1:][crowded[-1:]]
        if len(held[0]) > 1 or len(passed_on):
            yield _kinds(held, np.full(len(held[0]), len(passed_on) > 0))

    return settle


def _kinds(columns: list[np.ndarray], many: np.ndarray) -> pa.RecordBatch:
    key, _, _, row, start, size = columns
    return _batch([row, start, start + size, key, many], _FOUND)


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def repeated_blocks(segments: list[bytes], length: int, shard: int = _SHARD_SEGMENTS) -> tuple[np.ndarray, ...]:
    """All strings of ``length`` bytes in the segments: segment, place in it, and a number that equal strings share."""
    text = b"".join(segments)
    sizes = np.array([len(s) for s in segments])
    begins = np.cumsum(sizes) - sizes
    # A segment of n bytes has n + 1 suffixes; the last SYMBOL of them are too short for a symbol and end a chain.
    segment = np.repeat(np.arange(len(segments)), sizes + 1)
    place = np.arange(len(segment)) - np.repeat(begins + np.arange(len(segments)), sizes + 1)
    ends = place > sizes[segment] - SYMBOL
    whole = _mix(text + bytes(8), 3)  # 24 bytes, and the byte after them
    at = (begins[segment] + place)[~ends]
    last = np.frombuffer(text, np.uint8)[at + 24].astype(np.uint64)
    symbol = np.zeros(len(segment), np.int64)
    symbol[~ends] = np.unique((whole[at] ^ last) * np.uint64(0xD6E8FEB86659FD93) + last, return_inverse=True)[1] + 1

    orders, transforms = [], []
    bounds = np.searchsorted(segment, [*range(0, len(segments), shard), len(segments)])
    for low, high in zip(bounds, bounds[1:]):
        order = low + _sort_suffixes(symbol[low:high], ends[low:high])
        orders.append(order)
        transforms.append(np.where(place[order] >= SYMBOL, symbol[order - SYMBOL], 0))
    merged, block = _merge(transforms, [int(ends[a:b].sum()) for a, b in zip(bounds, bounds[1:])], length // SYMBOL)
    suffix = np.empty(len(merged), np.int64)
    suffix[np.argsort(merged, kind="stable")] = np.concatenate(orders)
    starts = place[suffix] <= sizes[segment[suffix]] - length
    return segment[suffix[starts]], place[suffix[starts]], block[starts]


def _sort_suffixes(symbol: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Suffixes in the order of their symbols, SYMBOL bytes apart, by doubling; chain ends sort first, in their order."""
    n = len(symbol)
    rank = np.where(ends, np.cumsum(ends) - 1, symbol + n)
    follow = np.where(ends, np.arange(n), np.minimum(np.arange(n) + SYMBOL, n - 1))
    while True:
        rank = np.unique(rank, return_inverse=True)[1]
        if rank.max(initial=0) == n - 1:
            return np.argsort(rank)
        rank, follow = rank * n + rank[follow], follow[follow]


def _merge(transforms: list[np.ndarray], ends: list[int], passes: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each suffix in the merged order, and its block of suffixes that begin with the same ``passes`` symbols."""
    sizes = [len(t) for t in transforms]
    firsts = np.cumsum(sizes) - sizes
    symbols = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(sizes)), sizes)
    chain_ends = np.repeat(np.arange(len(sizes)), ends)
    block = np.zeros(len(shard), np.int64)
    for _ in range(passes):
        # Read each transform from its start, in the order of the current interleaving.
        read = np.empty(len(shard), np.int64)
        read[np.argsort(shard, kind="stable")] = symbols
        some = np.flatnonzero(read)
        order = some[np.argsort(read[some], kind="stable")]
        changed = np.r_[True, (read[order][1:] != read[order][:-1]) | (block[order][1:] != block[order][:-1])][:len(order)]
        block = np.r_[np.arange(len(chain_ends)), len(chain_ends) + np.cumsum(changed)]
        shard = np.r_[chain_ends, shard[order]]
    return shard, block


def _compare_texts(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", _MERGED_SEGMENTS):
            table = table.sort_by([("doc_id", "ascending"), ("row", "ascending"), ("start", "ascending")]).combine_chunks()
            segment, place, block = repeated_blocks(table["segment"].to_pylist(), length)
            order = np.lexsort((segment, block))  # segments are in corpus order, and equal strings in different ones
            again = np.r_[False, block[order][1:] == block[order][:-1]][:len(order)]
            segment, place = segment[order][again], place[order][again]
            order = np.lexsort((place, segment))
            segment, place = segment[order], place[order]
            new = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)][:len(place)])
            stop = np.r_[new[1:], len(place)][:len(new)] - 1
            own, start = segment[new], table["start"].to_numpy()
            yield _batch([table["row"].to_numpy()[own], start[own] + place[new], start[own] + place[stop] + length],
                         "row long, start long, end long")

    return compare


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` for every row of ``docs(doc_id, text)``.

    ``removed`` lists the maximal runs of bytes (start, end) that are covered by
    a string of ``length`` bytes which also starts earlier: in a document with a
    smaller ``doc_id``, or earlier in the same one. ``kept`` is the rest as
    UTF-8 bytes, which may cut characters. Strings are judged on the input and
    never cross documents. A null text counts as empty; null ids come first, and
    of rows with equal ids one counts as earlier. ``length`` is a multiple of
    ``SYMBOL`` and at least 50. Segments of one anchor count as equal if their
    64-bit digests are.
    """
    if length % SYMBOL or length < 2 * SYMBOL:
        raise ValueError(f"length must be a multiple of {SYMBOL} and at least {2 * SYMBOL}")
    ship_package(docs.sparkSession)
    texts = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")),
                  "numbered-texts")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for row, doc_id, text in _rows(batches):
                key, start, end = segments_of(text, length)
                yield doc_id, row, [key, _digest(text, start, end), start, end - start]

        yield from _digests(rows())

    together = lambda df, *order: df.repartition("key").sortWithinPartitions("key", *order)
    settled = lambda segments: together(segments, "digest").mapInArrow(_settle(MANY_SEGMENTS, _ANCHORS_HELD), _FOUND)
    found = saved(settled(texts.mapInArrow(digests, _SEGMENT)), "repeated-segments")

    def with_text(segments: DataFrame) -> DataFrame:
        own = segments.groupBy("row").agg(F.collect_list(F.struct("key", "start", "end")).alias("segments"))
        return texts.join(own, "row").select("row", "doc_id", "text", "segments")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, doc_id, text, own in _rows(batches):
            yield _batch([np.array([s["key"] for s in own]), np.full(len(own), doc_id), np.full(len(own), row),
                          np.array([s["start"] for s in own]),
                          pa.array([text[s["start"]:s["end"]] for s in own], pa.binary())], _TEXTS)

    def cut_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for row, doc_id, text, own in _rows(batches):
                start = np.array([i for s in own for i in range(s["start"], s["end"] - length + 1)])
                key = [xxhash.xxh3_64_intdigest(text[i:i + length]) for i in start.tolist()]  # not the hash that is the digest
                yield doc_id, row, [np.array(key, np.uint64).view(np.int64), _digest(text, start, start + length), start,
                                    np.full(len(start), length)]

        yield from _digests(rows())

    few = with_text(found.filter("key IS NOT NULL AND NOT many"))
    many = with_text(found.filter("key IS NOT NULL AND many"))
    spans = (found.union(settled(many.mapInArrow(cut_strings, _SEGMENT)))
             .filter("key IS NULL").select("row", "start", "end")
             .union(together(few.mapInArrow(cut, _TEXTS)).mapInArrow(_compare_texts(length), "row long, start long, end long")))
    listed = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(listed, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
                 "removed array<struct<start:bigint,end:bigint>>, kept binary")


_TEXTS = "key long, doc_id long, row long, start long, segment binary"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Row number, document id (a null one as the least number), text in bytes and what follows."""
    for batch in in_row_slices(batches, 200):
        row, doc_id, text, *more = batch.columns
        yield from zip(row.to_pylist(), doc_id.fill_null(-(1 << 63)).to_pylist(), as_bytes(text), *(c.to_pylist() for c in more))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in in_row_slices(batches, 500):
        removed, kept = [], []
        texts = as_bytes(batch[1])
        for text, spans in zip(texts, batch[2].to_pylist()):
            runs: list[dict] = []
            for s in sorted(spans or [], key=lambda s: s["start"]):
                if runs and s["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                else:
                    runs.append(s)
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
            removed.append(runs)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(map(len, texts), pa.int64()), pa.array(removed, span),
                                          pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])
