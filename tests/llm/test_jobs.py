"""What the corpus jobs return, column by column, against plain Python on small tables made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from cairn.llm import jobs

PHRASE = " ".join(f"item{i}" for i in range(15))


def prose(n, seed):
    own = random.Random(seed)
    return " ".join("".join(own.choices("aeiourstln", k=2 + own.randrange(6))) for _ in range(n))


TEXTS = [prose(10 + 7 * i, i) for i in range(40)]
TEXTS += [TEXTS[9].upper(), TEXTS[9], TEXTS[30] + " one more", None, "", " \n", prose(9000, 77), "漢字 İ é " + TEXTS[3]]
TEXTS += [f"{prose(40, 90)} {PHRASE} {prose(30, 91)}", PHRASE.upper(), prose(600, 92) + " " + PHRASE, "short one", "x short one y"]
# Credentials made up for the tests.
TEXTS += ['say Password = "hunter2hunter2" and api_key:abc, token=ABCDEFGH/1 ', "AKIA" + "Z9" * 8 + " AKIASHORT " + "0af" * 12 + "é secret: x=y=zzzzzzzz"]
DOCS = dict(enumerate(TEXTS, 10))
ITEMS = [(1, PHRASE), (2, "short one"), (10, " ".join(PHRASE.split()[:13])), (3, None), (4, "never anywhere")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "ab"[i % 2], "s", 0) for i, t in DOCS.items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 5 == 0)) for i in DOCS if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    urls = [(1, "http://A.example.NET/en/x?q"), (2, "http://example.net/de/"), (3, "https://www.example.com/de/y"), (4, "nothing"),
            (5, None), (6, "http://b.org/fr/z#t"), (7, "http://b.org/f"), (8, "ftp://Host#frag"), (9, "http://notexample.com/de/")]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def fold(i, folds):
    return zlib.crc32(str(i).encode()) % folds


def found(job, spark, tables, *columns):
    return {tuple(r[c] for c in columns) for r in job(spark, tables).collect()}


def test_equal_texts(spark, tables):
    groups = defaultdict(list)
    for i, text in DOCS.items():
        groups[lower(text)].append(i)
    want = {(i, max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}
    assert found(jobs.equal_texts, spark, tables, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == want


def test_packed_sequences(spark, tables):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in DOCS.items()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in jobs.packed_sequences(spark, tables).collect():
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert (len(own), r.doc_tokens) == (r.length, len(ids[r.doc_id])) and r.length > 0
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in own))
        pieces[r.doc_id].append((r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    for spans, sizes in ((pieces, {i: len(x) for i, x in ids.items()}), (places, None)):
        for key, own in spans.items():
            end = 0
            for start, length in sorted(own):
                assert start == end
                end += length
            assert end == sizes[key] if sizes else end <= 1024
    assert pieces.keys() == ids.keys()


def test_near_duplicates(spark, tables):
    prints = {}
    for i, text in DOCS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[j:j + 4]) for j in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    want = {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    assert found(jobs.near_duplicates, spark, tables, "doc_id", "fingerprint", "component_id") == want


def test_secrets(spark, tables):
    patterns = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    want = set()
    for i, text in DOCS.items():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, p) in enumerate(patterns.items())
                 for m in re.finditer(p, text or "") if long_enough[kind](m)]
        count = Counter(n for _, n, _ in spans)
        want.add((i, count[0], count[1], count[2], sha(",".join(s for *_, s in sorted(spans)))))
    assert any(w[1] for w in want) and any(w[2] and w[3] for w in want)
    assert found(jobs.secrets, spark, tables, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_benchmark_overlap(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in ITEMS:
        own = words(text)
        for j in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[j:j + 13])].add(str(item))
    want = set()
    for i, text in DOCS.items():
        own, hit, items = words(text), set(), set()
        for window, holders in windows.items():
            for j in range(len(own) - len(window) + 1):
                if tuple(own[j:j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    items |= holders
        want.add((i, len(own), len(hit), len(items), sha(",".join(sorted(items))), len(hit) > 0 and 20 * len(hit) >= len(own)))
    assert {w[-1] for w in want if w[2]} == {True, False}
    assert found(jobs.benchmark_overlap, spark, tables, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_repeated_strings(spark, tables):
    seen, want = set(), set()
    for i, text in sorted(DOCS.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        runs = len(re.findall(b"\1+", bytes(gone)))
        want.add((i, len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g))))
    assert any(w[2] for w in want)
    assert found(jobs.repeated_strings, spark, tables, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_url_verdicts(spark, tables):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, tables).collect()}
    curated = {1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
               3: ("www.example.com", "/de/y", "example.com/de/", "block"), 6: ("b.org", "/fr/z", "org/fr/", "allow")}
    assert {k: got[k] for k in curated} == curated
    assert {k: v[:3] for k, v in got.items() if k not in curated} == {
        4: ("", "", None), 5: ("", "", None), 7: ("b.org", "/f", None), 8: ("host", "", None), 9: ("notexample.com", "/de/", None)}
    assert {v[3] for v in got.values()} <= {"allow", "block"}


def test_learned_scores_keep_their_fixed_parts(spark, tables):
    quality = jobs.text_quality(spark, tables).collect()
    assert {(r.doc_id, r.held_out, r.predicted) for r in quality} == {(r.doc_id, fold(r.doc_id, 3) == 1, int(r.score >= 0.5)) for r in quality}
    language = jobs.languages(spark, tables).collect()
    no_letter = {i for i, t in DOCS.items() if not re.search(r"[^\W\d_]", t or "")}
    assert {r.doc_id for r in language if r.lang_pred == "und"} == no_letter
    assert all(r.held_out == (fold(r.doc_id, 5) == 0) and r.lang_pred in ("a", "b", "und") for r in language)
    toxic = jobs.toxicity_severity(spark, tables).collect()
    for rows in (quality, language, toxic):
        assert sorted(r.doc_id for r in rows) == sorted(DOCS)
    assert all(0 <= r.score <= 1 for r in quality + language)
