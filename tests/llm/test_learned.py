"""Learned and pattern-based operators: held-out accuracy and brute force on rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from cairn.llm import jobs, language_id, quality, repeats, secret_scan, url_filter

SCHEMA = "doc_id long, text string"


def prose(seed, n, letters="aeiourstlnm", words=3000):
    pick = random.Random(seed)
    word = lambda i: "".join(random.Random(f"{letters}{i}").choices(letters, k=2 + i % 6))
    return " ".join(word(int(pick.paretovariate(0.7)) % words) for _ in range(n))


def test_quality_on_held_out_texts(spark):
    """Bad texts are repeated words or symbols, both made up."""
    def bad(i):
        return " | ".join(prose(i, 60).split()) if i % 4 else " ".join(w for w in prose(i, 8).split() for _ in range(15))
    rows = [(i, bad(i) if i % 2 else prose(i, 20 + i % 100)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(None, None), (900, ""), (901, "x" * 300_000)], SCHEMA)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
    assert len(got) == 603 and all(0 <= r.quality <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([(r.quality >= 0.5) == (r.doc_id % 2 == 0) for r in held]) > 0.95


def test_quality_gradients_match_differences():
    model = quality._new_model()
    text = prose(1, 120).encode()
    loss = lambda: -np.log(quality_of(model, text))
    quality_of = lambda m, t: m.score(t, (m.embedding @ m.filters))
    slopes = quality._slopes(model, text, 1, model.embedding @ model.filters)
    for value, slope in zip(model.parameters(), slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 1e-5
        up = loss()
        value[at] -= 2e-5
        assert slope[at] == pytest.approx((up - loss()) / 2e-5, rel=1e-2, abs=1e-6)
        value[at] += 1e-5


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "aeiourstlnm", "bb": "äöüchkeistn", "cc": "éèaouqlmpt"}
    rows = [(i, prose(i, 12, letters), lang) for i, (lang, letters) in enumerate(list(alphabets.items()) * 60)]
    odd = [(None, None, "aa"), (500, "", "bb"), (501, "12 ² ½ !?", None), (502, "Ⅷ", None), (503, "漢字 😀", "aa"), (504, prose(1, 9), None)]
    learned = spark.createDataFrame([r for r in rows if r[0] % 5] + odd, SCHEMA + ", lang string")
    got = language_id.identify_language(spark.createDataFrame(rows + odd, SCHEMA + ", lang string"),
                                        language_id.fit_languages(learned)).collect()
    assert all(r.language.lang == r.lang and 0 < r.language.score <= 1 for r in got if r.doc_id is not None and r.doc_id < 500)
    assert {r.doc_id for r in got if r.language.lang == "und"} == {None, 500, 501, 502}
    nothing = language_id.fit_languages(learned.limit(0))
    assert {r.language.lang for r in language_id.identify_language(learned, nothing).collect()} == {"und"}


def plain_spans(text):
    patterns = {"assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 2, 8),
                "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16), "hex": (re.compile("[0-9a-f]+"), 0, 32)}
    found = [(m.start(), i, m.end(), kind) for i, (kind, (rule, group, least)) in enumerate(patterns.items())
             for m in rule.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secrets(spark):
    """All credentials here are made up."""
    pick = random.Random(3)
    code = lambda n, letters="0123456789abcdef": "".join(pick.choices(letters, k=n))
    rows = [(i, f"é😀 {code(i % 40)} Password: '{code(i % 12)}' x AKIA{code(i % 20, 'ABC123')} token=secret=abcdefgh", f"o{i % 9}") for i in range(60)]
    rows += [(100 + i, 'api_key = "shared0example9value"', f"o{i}") for i in range(8)]
    rows += [(200, "token: secret: abcdefghij token:\n x", "a"), (201, None, None), (None, "", "a"), (202, "secret=aaaaaaaaaa", "a"),
             (203, " ".join(f"passwd={code(9)}" for _ in range(300)), "a"), (203, "AKIA" + "AKIA" * 5, "a"),
             (204, "see Zx81kLm9Qw77TyUi03PaSd5f here", "a")]
    docs = spark.createDataFrame(rows, SCHEMA + ", source string")
    got = secret_scan.find_secrets(docs).collect()
    own = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "key"]) for r in got]
    assert sorted(map(str, own)) == sorted(str((i, plain_spans(t))) for i, t, _ in rows)
    verdicts = {r.doc_id: {s.verdict for s in r.secrets} for r in got}
    assert verdicts[100] == {"example"} and verdicts[202] == {"placeholder"} and verdicts[204] == {"live"}


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "https://example.net/EN/", "https://b.net", "https://b.net/", "x://badexample.com/de/1",
            "x://m.example.com/de/1", "no scheme", None, "", "http://", "HTTP://É.org/fr/a://b", "a?b://c.org/fr/", "http://o.org?/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    none = spark.createDataFrame([], "tokens array<string>, key string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, jobs.HOST_RULES, none).collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("example.net", "/EN/", "net/", "block"),
        2: ("b.net", "", None, "allow"), 3: ("b.net", "/", "net/", "block"), 4: ("badexample.com", "/de/1", None, "allow"),
        5: ("m.example.com", "/de/1", "example.com/de/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("", "", None, "allow"), 10: ("É.org", "/fr/a://b", "org/fr/", "allow"),
        11: ("c.org", "/fr/", "org/fr/", "allow"), 12: ("o.org", "", None, "allow")}


def test_mined_url_rules(spark):
    rows = [(f"http://{'ads' if i % 3 == 0 else 'www'}.h{i % 7}.com/{'en' if i % 2 else 'de'}/{i}", i % 3 == 0 and i % 2 == 1)
            for i in range(300)]
    labelled = spark.createDataFrame(rows + [(None, True), ("x", None)], "url string, blocked boolean")
    mined = url_filter.mine_block_rules(labelled)
    assert [sorted(r.tokens) for r in mined.collect()] == [["host:ads", "path:en"]]
    pages = spark.createDataFrame([(1, "http://ads.new.com/en/5"), (2, "http://ads.new.com/de/5"), (1, "http://ads.new.com/en/5")],
                                  "page_id long, url string")
    got = url_filter.judge_urls(pages, [], mined).collect()
    assert sorted((r.page_id, r.verdict) for r in got) == [(1, "block"), (1, "block"), (2, "allow")]
    assert url_filter.mine_block_rules(labelled.limit(0)).count() == 0


def plain_removal(rows, length):
    seen, result = set(), []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for j in range(len(data) - length + 1):
            part = data[j:j + length]
            if part in seen:
                gone[j:j + length] = True
            seen.add(part)
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        result.append((i, len(data), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return result


@pytest.mark.parametrize("many", [20_000, 2])
def test_repeated_strings(spark, many, monkeypatch):
    monkeypatch.setattr(repeats, "MANY_SEGMENTS", many)
    monkeypatch.setattr(repeats, "_SHARD_SEGMENTS", 7)
    monkeypatch.setattr(repeats, "_ANCHORS_HELD", 50)
    pick, shared = random.Random(5), prose(77, 200, "éabcd")
    rows = []
    for i in range(60):
        a, b = sorted((pick.randrange(len(shared)), pick.randrange(len(shared))))
        rows.append((i, f"{prose(i, pick.randrange(40))} {shared[a:b]} {prose(i + 500, pick.randrange(40))}"))
    rows += [(70, rows[3][1]), (71, rows[3][1][:300] + "!" + rows[3][1][300:]), (72, "for " * 90), (73, "é" * 200), (74, "x" * 99),
             (75, "y" * 100), (76, "y" * 101), (77, None), (78, "")]
    shuffled = [(None, rows[5][1]), *rows]
    pick.shuffle(shuffled)
    got = repeats.remove_repeats(spark.createDataFrame(shuffled, SCHEMA).repartition(4)).collect()
    want = plain_removal([(None, rows[5][1]), *rows], 100)
    assert sorted((str(r.doc_id), r.n_bytes, len(r.removed), bytes(r.kept)) for r in got) == sorted((str(i), *x) for i, *x in want)


def test_different_strings_around_a_common_passage_are_kept(spark):
    """Made-up texts that differ in their number only, chosen so that their 32-bit hashes (XXH32) are equal."""
    common = "a line that stands in very many documents, each time with another number before it and an end"
    rows = [(i, f"{n:06} {common}"[:100]) for i, n in enumerate((51118, 111702, 50487, 114362))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in got) == rows


def segment_batches(rows, size):
    """Batches of made-up segments (key, digest, row) of 100 bytes, in the order in which they are settled."""
    rows = sorted(rows, key=lambda r: r[:2])
    for i in range(0, len(rows), size):
        key, digest, row = (np.array(c) for c in zip(*rows[i:i + size]))
        yield repeats._batch([key, digest, row, row, row * 0, np.full(len(row), 100, np.int32), row < 0], repeats._SEGMENT)


@pytest.mark.parametrize("size", [1, 3, 10, 1000])
def test_segments_are_settled_across_batches(size):
    pick = random.Random(size)
    rows = [(key := pick.randrange(-4, 12), pick.randrange(-9, (-8, -5, 9)[key % 3]), i) for i in range(600)] + [(20, 1, 600), (21, 1, 601)]
    pick.shuffle(rows)
    kinds = {}
    for key, digest, row in rows:
        kinds.setdefault(key, {}).setdefault(digest, []).append(row)
    firsts = {(min(own), key, len(k) > 12) for key, k in kinds.items() if len(k) > 1 for own in k.values()}
    again = {row for k in kinds.values() for own in k.values() for row in own if row != min(own)}
    got = [r for b in repeats._settle(12, size)(segment_batches(rows, size)) for r in b.to_pylist()]
    assert {many for *_, many in firsts} == {True, False}
    assert sorted((r["row"], r["key"], r["many"]) for r in got if r["key"] is not None) == sorted(firsts)
    assert sorted(r["row"] for r in got if r["key"] is None) == sorted(again)


def test_an_anchor_with_many_segments_is_never_held_whole():
    read = passed_on = most = 0

    def batches():
        nonlocal read, most
        for batch in segment_batches([(7, i, i) for i in range(5000)], 50):
            most = max(most, read - passed_on)
            read += batch.num_rows
            yield batch

    for batch in repeats._settle(100, 50)(batches()):
        passed_on += batch.num_rows
    assert passed_on == 5000 and most <= 150


def test_merged_transforms_group_equal_strings():
    texts = [prose(i % 6, 30).encode()[i % 9:][:150] for i in range(40)]
    segment, place, block = repeats.repeated_blocks(texts, 100, shard=6)
    groups = {}
    for s, p, b in zip(segment.tolist(), place.tolist(), block.tolist()):
        groups.setdefault(texts[s][p:p + 100], set()).add(b)
    assert len(segment) == sum(len(t) - 99 for t in texts if len(t) >= 100)
    assert all(len(b) == 1 for b in groups.values()) and len({min(b) for b in groups.values()}) == len(groups)


def test_empty_table_of_texts(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert secret_scan.find_secrets(spark.createDataFrame([], SCHEMA + ", source string")).count() == 0


def test_touching_spans_of_a_row_are_joined():
    rng = np.random.default_rng(3)
    for n in (0, 1, 40):
        row, start = rng.integers(0, 4, n), rng.integers(0, 200, n)
        end = start + rng.integers(1, 9, n)
        covered = {(r, i) for r, a, b in zip(row, start, end) for i in range(a, b)}
        spans = list(zip(*(x.tolist() for x in repeats._joined(row, start, end))))
        assert {(r, i) for r, a, b in spans for i in range(a, b)} == covered
        assert all(r != s or b < c for (r, _, b), (s, c, _) in zip(spans, spans[1:]))
