"""Ranked search against scoring every document for every item in plain Python."""

import math
import random
import re
from collections import Counter

from cairn.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    counts = {i: Counter(terms(t)) for i, t in docs if i is not None and terms(t)}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    having = Counter(t for c in counts.values() for t in c)
    rows, by_id = [], {}
    for item, text in items:
        by_id.setdefault(item, set()).update(terms(text))
    for item, own in by_id.items():
        scores = []
        for doc, count in counts.items():
            m = 50 + 50 * sum(count.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                        * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t in own if t in count)
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return rows


def texts(n, seed, words=300):
    pick = random.Random(seed)
    return [" ".join(f"W{int(pick.paretovariate(0.8)) % words}é" for _ in range(pick.choice([1, 5, 40, 200]))) for _ in range(n)]


DOCS = [(i, t) for i, t in enumerate(texts(400, 1))]
DOCS += [(1000 + i, DOCS[7][1]) for i in range(120)]  # more equal texts than ranks
DOCS += [(2000, None), (2001, ""), (2002, "--- !"), (2003, "w1é " * 50_000), (None, "w1é")]
ITEMS = [(i, t) for i, t in enumerate(texts(12, 2))] + [(50, DOCS[7][1]), (51, None), (52, "?"), (53, "unseen"), (3, "W299é w5é"), (None, "w2é")]


def test_ranks_match_scoring_everything(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.ranked_documents(spark, str(tmp_path))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == set(ranked(DOCS, ITEMS, 50))


def test_small_trees_groups_and_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "WIDTH", 60)
    monkeypatch.setattr(lexical_search, "_ENTRIES", 60 * 90)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 3000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, score string")
    items = spark.createDataFrame([(str(i), t) for i, t in ITEMS], "item_id string, text string")
    want = ranked(DOCS, [(str(i), t) for i, t in ITEMS], 5)
    assert {tuple(r) for r in lexical_search.rank_documents(docs, items, top=5).collect()} == set(want)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some text")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []
    assert len(lexical_search.rank_documents(docs, items).collect()) == 1
