"""Ranked lexical search: exact inner products found through sparse ball trees.

A document's score for an item is the inner product of two sparse vectors: how
strongly the document uses each term, and the term's weight where the item has
it. Texts are cut into terms once; what is searched are the short vectors over
the terms that items use. Every task arranges its documents in trees of balls.
A ball bounds what its documents can score, from their centroid and how far
they lie from it. An item opens balls in the order of their bounds until the
next one can't reach its best documents so far. Bounds are rounded up; the
scores at the leaves are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cairn.llm.common import as_bytes, in_row_slices, saved
from cairn.llm.decontamination import words_of
from cairn.session import ship_package

#: Text of the items whose terms a task holds at once; more text takes more passes over the documents.
BLOCK_BYTES = 16 << 20
#: Terms and items searched for with one tree, unless a single item has more terms.
WIDTH, ITEMS = 8192, 1024
#: Entries of the table of documents and terms below one tree, and the documents of a leaf.
_ENTRIES, _LEAF = 8 << 20, 32


@dataclass
class _Queries:
    """Items searched for with one tree: the terms they use and, for each item, where its own are among them."""

    items: list[int]
    terms: np.ndarray
    own: list[np.ndarray]


def _in_groups(item_terms: list[np.ndarray]) -> list[_Queries]:
    groups, own, used = [], [], set()

    def close() -> None:
        terms = np.array(sorted(used), np.int64)
        groups.append(_Queries(list(own), terms, [np.searchsorted(terms, item_terms[i]) for i in own]))

    for i, terms in enumerate(item_terms):
        if own and (len(own) == ITEMS or len(used.union(terms.tolist())) > WIDTH):
            close()
            own, used = [], set()
        own.append(i)
        used.update(terms.tolist())
    if own:
        close()
    return groups


@dataclass
class _Ball:
    """A range of documents, how far their scores can reach for each item, and the two balls inside."""

    begin: int
    end: int
    centroid: np.ndarray
    reach: np.ndarray
    radius: float
    inside: tuple[_Ball, _Ball] | None = None


def _arranged(doc: np.ndarray, term: np.ndarray, value: np.ndarray, n: int, width: int) -> tuple[np.ndarray, int]:
    """An order of ``n`` documents in which halves of halves lie close together, and how often it is halved.

    Each range is split in the middle of the direction between two of its documents that lie far apart.
    """
    order = np.arange(n)
    depth = max(0, math.ceil(math.log2(max(1, n) / _LEAF)))
    squares = np.bincount(doc, value * value, n)
    ends = np.searchsorted(doc, np.arange(n + 1))
    for level in range(depth):
        begins = (n * np.arange(1 << level)) >> level
        part = np.empty(n, np.int64)
        part[order] = np.repeat(np.arange(1 << level), np.diff(np.append(begins, n)))

        def products(pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = np.zeros((len(pivots), width))
            for i, p in enumerate(pivots):
                rows[i, term[ends[p]:ends[p + 1]]] = value[ends[p]:ends[p + 1]]
            return np.bincount(doc, value * rows[part[doc], term], n), squares[pivots][part]

        def farthest(pivots: np.ndarray) -> np.ndarray:
            along, own = products(pivots)
            apart = squares - 2 * along + own
            return order[np.lexsort((-apart[order], part[order]))][begins]

        one = farthest(order[begins])
        other = farthest(one)
        place = products(one)[0] - products(other)[0]
        order = order[np.lexsort((place[order], part[order]))]
    return order, depth


def _balls(table: np.ndarray, depth: int) -> _Ball:
    """The tree over the rows of ``table``, from the leaves up."""
    n = len(table)
    level = []
    for i in range(1 << depth):
        begin, end = (n * i) >> depth, (n * (i + 1)) >> depth
        rows = table[begin:end]
        centroid = rows.mean(0)
        apart = rows - centroid
        level.append(_Ball(begin, end, centroid, apart.max(0), float(np.sqrt((apart * apart).sum(1).max()))))
    while len(level) > 1:
        above = []
        for a, b in zip(level[::2], level[1::2]):
            share = (a.end - a.begin) / (b.end - a.begin)
            centroid = share * a.centroid + (1 - share) * b.centroid
            reach = np.maximum(a.centroid + a.reach, b.centroid + b.reach) - centroid
            radius = max(x.radius + float(np.linalg.norm(x.centroid - centroid)) for x in (a, b))
            above.append(_Ball(a.begin, b.end, centroid, reach, radius, (a, b)))
        level = above
    return level[0]


class _Best:
    """The highest scores of an item so far, equal ones by ascending document."""

    def __init__(self, top: int) -> None:
        self.top, self.least = top, 1
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        new = scores >= self.least
        if not new.any():
            return
        scores, docs = np.append(self.scores, scores[new]), np.append(self.docs, docs[new])
        first = np.lexsort((docs, -scores))[:self.top]
        self.scores, self.docs = scores[first], docs[first]
        if len(first) == self.top:
            self.least = int(self.scores[-1])


def _search(queries: _Queries, table: np.ndarray, root: _Ball, docs: np.ndarray, best: list[_Best]) -> None:
    """Add to ``best`` what the documents of a tree score."""
    wanted = np.zeros((len(queries.terms), len(queries.items)))
    for i, own in enumerate(queries.own):
        wanted[own, i] = 1
    lengths = np.sqrt(wanted.sum(0))
    nodes = [root]
    for node in nodes:
        nodes.extend(node.inside or ())
    at = {id(node): i for i, node in enumerate(nodes)}
    centres = np.stack([node.centroid for node in nodes]) @ wanted
    by_term = centres + np.stack([node.reach for node in nodes]) @ wanted
    by_ball = centres + np.array([node.radius for node in nodes])[:, None] * lengths
    bounds = np.minimum(by_term, by_ball) * (1 + 1e-9) + 1  # more than rounding can have taken off
    for i, (item, own) in enumerate(zip(queries.items, queries.own)):
        found, bound = best[item], bounds[:, i].tolist()
        open_balls = [(-bound[0], 0)]
        while open_balls and -open_balls[0][0] >= found.least:
            node = nodes[heapq.heappop(open_balls)[1]]
            if node.inside:
                for x in node.inside:
                    heapq.heappush(open_balls, (-bound[at[id(x)]], at[id(x)]))
            else:
                scores = table[node.begin:node.end].take(own, 1).astype(np.int64).sum(1)
                found.add(scores, docs[node.begin:node.end])


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: how many, and which of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in in_row_slices(batches, 500):
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), as_bytes(batch[1])):
                if words := words_of(text):
                    own = np.fromiter((number(w, -1) for w in words), np.int32, len(words))
                    rows.append((doc_id, len(words), *np.unique(own[own >= 0], return_counts=True)))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").dropna().mapInArrow(
        read, "doc_id long, n long, terms array<int>, counts array<long>")


def _document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch[0].flatten().to_numpy(), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = np.zeros(size, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents for each item: (item_id, rank, doc_id, score), ranks from 1.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z in lower case. A document's score sums, over the item's different
    terms, the term's weight (1000 times the logarithm of its rarity) times a
    saturating share of its occurrences, which counts less in long documents.
    All but the logarithm is whole-number arithmetic. Equal scores rank by
    ascending ``doc_id``; documents that score 0 aren't ranked.

    Null and empty texts have no terms and don't count as documents, and rows
    without a ``doc_id`` are left out. Rows of ``items`` that share an id, null
    included, are one item with the terms of all. Items without terms, or whose
    terms no document has, get no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = items.schema["item_id"].dataType
    named = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = None
    for i in range(blocks):
        own = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) if blocks > 1 else named
        part = _rank_block(docs, own.collect(), kind, top)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def _rank_block(docs: DataFrame, items: list, kind, top: int) -> DataFrame:
    """The best documents of every task for each item of a block."""
    vocabulary: dict[bytes, int] = {}
    item_terms = [np.array(sorted({vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text.encode())}), np.int64)
                  for _, text in items]
    vectors = saved(_term_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n")).first()
    having = _document_counts(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in having], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((_in_groups(item_terms), weights, [r[0] for r in items]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, weight, ids = shared.value
        best = [_Best(top) for _ in ids]
        rows = _ENTRIES // max([1, *(len(queries.terms) for queries in groups)])
        for batch in _gathered(batches, max(_LEAF, rows)):
            for queries in groups:
                _search_rows(batch, queries, weight, n_docs, n_terms, best)
        for item_id, b in zip(ids, best):
            if len(b.docs):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item_id] * len(b.docs), to_arrow_type(kind)), pa.array(b.docs), pa.array(b.scores)],
                    ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, f"item_id {kind.simpleString()}, doc_id long, score long")


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in in_row_slices(batches, rows):
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.concat_batches(held)
            yield table.slice(0, rows)
            held = [table.slice(rows)] if table.num_rows > rows else []
    if held:
        yield pa.concat_batches(held)


def _search_rows(batch: pa.RecordBatch, queries: _Queries, weight: np.ndarray, n_docs: int, n_terms: int,
                 best: list[_Best]) -> None:
    """Build a tree over the documents of a batch that have any of the terms, and search it."""
    ids, lengths = batch["doc_id"].to_numpy(), batch["n"].to_numpy()
    doc = np.repeat(np.arange(len(ids)), batch["terms"].value_lengths().to_numpy())
    term, count = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    column = np.minimum(np.searchsorted(queries.terms, term), len(queries.terms) - 1) if len(queries.terms) else term
    known = queries.terms[column] == term if len(queries.terms) else np.zeros(len(term), bool)
    doc, term, column, count = doc[known], term[known], column[known], count[known]
    if not len(doc):
        return
    length = 50 + (50 * lengths * n_docs) // n_terms
    value = (weight[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length[doc]))).astype(float)
    kept, doc = np.unique(doc, return_inverse=True)
    order, depth = _arranged(doc, column, value, len(kept), len(queries.terms))
    place = np.empty(len(kept), np.int64)
    place[order] = np.arange(len(kept))
    table = np.zeros((len(kept), len(queries.terms)))
    table[place[doc], column] = value
    _search(queries, table, _balls(table, depth), ids[kept][order], best)
