"""The corpus operators against brute force on small rows made up for the tests."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import xxhash

from cairn.llm import common, decontamination, exact_dedup, jobs, packing, simhash, toxicity

SCHEMA = "doc_id long, text string"


def words(seed, n, vocabulary=60):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}é" if pick.random() < 0.1 else f"Word{pick.randrange(vocabulary)}"
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empties, copies, near copies, repeated rows, odd white space, a long text."""
    rows = [(i, words(i % 25, 5 + 7 * (i % 25))) for i in range(60)]
    rows += [(100 + i, words(7, 600) + f" ending{i}") for i in range(12)]
    rows += [(200, None), (201, ""), (202, ""), (None, words(3, 26)), (None, "alone"), (5, words(5, 40)), (5, words(5, 40)),
             (203, "  two  spaces \n\n and\tmore  "), (204, "ÀÉ UPPER"), (205, "Àé upper"), (206, "ÀÉ upper"),
             (207, words(99, 30_000, 5000)), (208, "<|endoftext|> is text"), (209, "a\x1cb !\x1f! 　x  y \r\n z")]
    random.Random(1).shuffle(rows)
    return rows


def lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts(spark, docs, keep):
    rows = docs + [(1000 + i, "one text that fills many tasks") for i in range(400)]
    got = exact_dedup.group_equal_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), keep).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(hashlib.sha256(lower(text)).hexdigest(), []).append(i)
    assert sorted((r.text_sha256, str(r.doc_id)) for r in got) == sorted((k, str(i)) for k, v in groups.items() for i in v)
    for sha, ids in groups.items():
        best = (min if keep == "smallest" else max)((i for i in ids if i is not None), default=None)
        own = [r for r in got if r.text_sha256 == sha]
        assert {(r.keep_id, r.group_size) for r in own} == {(best, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [best]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_equal_texts_stays_whole(spark, docs, keep):
    rows = docs + [(1000 + i, "one text that fills many tasks") for i in range(400)]
    frame = spark.createDataFrame([(*r, str(r[0]), [1]) for r in rows], SCHEMA + ", head string, part array<int>").repartition(5)
    got = exact_dedup.keep_one_of_equal_texts(frame, keep)
    assert got.schema.names == frame.schema.names
    kept = exact_dedup.group_equal_texts(frame, keep).filter("kept").collect()
    assert sorted((str(r.doc_id), r.head) for r in got.collect()) == sorted((str(r.doc_id), str(r.doc_id)) for r in kept)
    assert exact_dedup.keep_one_of_equal_texts(frame.limit(0)).count() == 0


def plain_fingerprint(text, k):
    w = lower(text).split()
    shingles = [b" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))] if w else []
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(nodes, linked):
    label = dict(zip(nodes, nodes))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("radius,tile", [(4, 20_000), (4, 3), (0, 20_000)])
def test_near_duplicate_groups(spark, docs, radius, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", tile)
    got = simhash.near_duplicate_groups(spark.createDataFrame(docs, SCHEMA), 4, radius).collect()
    prints = [(i, plain_fingerprint(t, 4)) for i, t in docs]
    ids = {}
    for i, f in prints:
        if i is not None:
            ids[f] = min(i, ids.get(f, i))
    close = [(ids[a], ids[b]) for a, b in itertools.combinations(ids, 2) if (a ^ b).bit_count() <= radius]
    label = plain_components(sorted(set(ids.values())), close)
    want = [(i, f, label[ids[f]] if f in ids else None) for i, f in prints]
    assert len(close) > 3 or not radius
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in got)


def test_close_pairs_finds_every_pair_once():
    pick = np.random.default_rng(1)
    key = np.sort(pick.integers(0, 3, 400))
    bits = pick.integers(0, 2**63, 20).astype(np.uint64)[pick.integers(0, 20, 400)]
    for _ in range(3):
        bits = bits ^ (np.uint64(1) << pick.integers(0, 64, 400).astype(np.uint64))
    for radius in (0, 1, 3, 4, 7):
        got = [p for a, b in simhash.close_pairs(key, bits, radius) for p in zip(a.tolist(), b.tolist())]
        assert sorted(got) == [(i, j) for i, j in itertools.combinations(range(400), 2)
                               if key[i] == key[j] and int(bits[i] ^ bits[j]).bit_count() <= radius]


def test_connected_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (300, 259)]
    random.Random(2).shuffle(links)
    got = dict(common.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, 300, *range(200, 260)]}


def test_packing_round_trip(spark, docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(spark.createDataFrame(docs, SCHEMA).repartition(3), jobs.byte_tokenizer(), length=64).collect()
    sequences, texts = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(own))]
        assert [o for o, _ in sorted(own)] == ends[:-1]
    sizes = [sum(n for _, n in sequences[i]) for i in range(len(sequences))]
    assert set(sizes[:-1]) == {64} and 0 < sizes[-1] <= 64
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        if p.start == 0:
            texts.setdefault(p.doc_id, []).append(b"")
        texts[p.doc_id][-1] += p.ids
        assert len(texts[p.doc_id][-1]) == 4 * (p.start + p.length)
    want = {}
    for i, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.setdefault(i, []).append(np.array(ids, "<u4").tobytes())
    assert {k: sorted(v) for k, v in texts.items()} == {k: sorted(v) for k, v in want.items()}


def test_long_white_space_has_the_same_tokens(monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = jobs.byte_tokenizer().load()
    assert len(encode(" " * 1_200_000 + "end")) > 1  # too long for the split pattern
    monkeypatch.setattr(packing, "LONG_RUN", 3)
    for space in (" ", "\n", "\t ", "\u3000"):
        for text in ("a{}b", "a{}", "{}", "{}1", "{}'s", "a{}<|endoftext|>{}b", "{}a b  c{}\n!"):
            text = text.replace("{}", space * 9)
            assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def plain_overlap(text, items, window):
    own = decontamination.words_of((text or "").encode())
    hit, ids = set(), set()
    for item, passage in items:
        p = decontamination.words_of((passage or "").encode())
        n = min(window, len(p))
        for i in range(len(p) - n + 1 if p else 0):
            for j in range(len(own) - n + 1):
                if own[j:j + n] == p[i:i + n]:
                    hit.update(range(j, j + n))
                    ids.add(str(item))
    return len(own), len(hit), sorted(ids)


@pytest.mark.parametrize("block", [decontamination.BLOCK_BYTES, 300])
def test_benchmark_text(spark, docs, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = [(i, words(50 + i, 20)) for i in range(8)] + [(10, "w3é"), (11, "word1 word2"), (12, None), (13, " . "), (2, "extra")]
    rows = [r for r in docs if r[0] != 207]
    rows += [(500 + i, f"{words(i, 9)} {words(50 + i, 20).upper().replace('É', 'é')}, {words(i, 30)}") for i in range(8)]
    rows += [(600, " ".join(words(51, 20).split()[3:16])), (601, " ".join(words(51, 20).split()[3:15])), (602, words(51, 20) * 3)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", benchmark int")
    got = decontamination.find_benchmark_text(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = sorted(str((i, *plain_overlap(t, items, 13))) for i, t in rows)
    assert sorted(str((r.doc_id, *r.benchmark)) for r in got) == want
    assert sum(r.benchmark.n_hit > 12 for r in got) >= 9


def test_toxicity_grades_made_up_insults(spark):
    """The 'insults' are invented words."""
    pick, rows, labels = random.Random(4), [], []
    for i in range(600):
        bad = i % 4 == 0
        own = words(1000 + i, 120, 400).split() + ["grumbol" + pick.choice(["", "ish", "er"])] * (pick.randint(3, 12) if bad else 0)
        pick.shuffle(own)
        rows.append((i, " ".join(own), "x"))
        labels.append((i, int(bad)))
    frame = spark.createDataFrame(rows + [(None, None, "x"), (700, "", "x")], SCHEMA + ", toxicity string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3] + [(None, 1), (3, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(frame, toxicity.fit_severity(frame, known)).collect()
    assert len(got) == 602
    held = [r for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 0]
    assert np.mean([(r.toxicity.grade > 0) == (r.doc_id % 4 == 0) for r in held]) > 0.97
    hits = lambda r: r.text.lower().count("grumbol")
    mild, severe = ([r.toxicity.severity for r in held if low <= hits(r) <= high] for low, high in ((3, 5), (10, 12)))
    assert np.mean(severe) > np.mean(mild) + 0.5
    assert all(r.toxicity.grade == 0 for r in got if not r.text)


def test_thresholds_stay_in_order_and_share_weights():
    pick = np.random.default_rng(3)
    value = pick.random(500)
    weights, thresholds = toxicity._cumulative_link(np.arange(500), np.zeros(500, int), value / 100,
                                                    np.minimum((value * 4).astype(int), 3), 1)
    assert weights[0] > 0 and (np.diff(thresholds) > 0).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.group_equal_texts(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert packing.pack(none, jobs.byte_tokenizer()).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_benchmark_text(none, items).count() == 0
    assert decontamination.find_benchmark_text(spark.createDataFrame([(1, "a b")], SCHEMA), items).first().benchmark.n_words == 2
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(none, toxicity.fit_severity(none, labels)).count() == 0
