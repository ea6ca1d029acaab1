"""Bulk copies: bytes land exactly, clashes are never written, reruns are
idempotent, retries count attempts and the report adds up."""

import hashlib
import os

import duckdb

from cairn.operators import transfer as X
from cairn.plans import transfer as P


def test_copies_hold_source_bytes(spark, sf001, tmp_path):
    out = str(tmp_path / "run")
    results = P.bulk_transfer(spark, sf001, out)
    rows = results.collect()
    content = {(s, p): c for s, p, c in duckdb.sql(
        f"SELECT server, path, content FROM '{sf001}/remote_files.parquet'").fetchall()}
    assert rows
    for r in rows:
        target = X.local_target(r.dest_path, f"{out}/dest")
        src = content[(r.server, r.source_path)]
        if r.status == "copied":
            with open(target, "rb") as f:
                data = f.read()
            assert hashlib.md5(data).digest() == hashlib.md5(bytes(src)).digest() and r.bytes == len(data)
            assert r.error is None
        elif r.status == "clash":
            assert r.bytes == 0 and not os.path.exists(target)
        else:
            assert r.status == "failed" and src is None and r.bytes == 0 and r.error
    leftovers = [n for _, _, fs in os.walk(f"{out}/dest") for n in fs if n.endswith(".part")]
    assert not leftovers
    again = sorted(map(tuple, P.bulk_transfer(spark, sf001, out).collect()))
    assert again == sorted(map(tuple, rows))


def test_clashing_destination_is_rejected(spark, tmp_path):
    # Requests and server files made up for the test: two sources share one destination name.
    requests = spark.createDataFrame([(1, "ftp://h/a/", "file:///out"), (2, "ftp://H/b/*.bin", "file:///out/")],
                                     "request_id long, source_uri string, dest_uri string")
    remote = spark.createDataFrame(
        [(1, "h", "/a/x.bin", False, 3, 0, b"abc"), (2, "h", "/b/x.bin", False, 2, 0, b"zz"),
         (3, "h", "/a/y.bin", False, 1, 0, None), (4, "h", "/a/sub", True, 0, 0, None),
         (5, "h", "/b/z.txt", False, 1, 0, b"q")],
        "file_id long, server string, path string, is_dir boolean, size_bytes long, modified_ms long, content binary")
    listing = X.file_listing(requests, remote)
    assert sorted((r.request_id, r.path) for r in listing.collect()) == [
        (1, "/a/sub"), (1, "/a/x.bin"), (1, "/a/y.bin"), (2, "/b/x.bin")]
    manifest = X.transfer_manifest(listing, requests)
    assert [tuple(r) for r in X.transfer_clashes(manifest).collect()] == [("file:///out/x.bin", 2)]
    res = {r.source_path: r for r in X.bulk_copy(X.copy_plan(manifest), remote, str(tmp_path)).collect()}
    assert res["/a/x.bin"].status == res["/b/x.bin"].status == "clash"
    assert res["/a/y.bin"].status == "failed"
    assert not os.path.exists(tmp_path / "out" / "x.bin")
    report = {r.request_id: tuple(r)[1:] for r in X.transfer_report(
        requests, manifest, X.bulk_copy(X.copy_plan(manifest), remote, str(tmp_path))).collect()}
    assert report == {1: (2, 0, 1, 1, 0), 2: (1, 0, 0, 1, 0)}


def test_retry_counts_attempts(spark, sf001, tmp_path):
    rows = P.transfer_retry(spark, sf001, str(tmp_path / "r")).collect()
    for r in rows:
        assert r.attempts == (2 if r.status == "failed" else 1)


def test_in_place_copies_go_to_the_requested_destination(spark, tmp_path):
    # A request and a server file made up for the test.
    spark.createDataFrame([(1, "ftp://h/a/", f"file://{tmp_path}/wanted")], "request_id long, source_uri string, dest_uri string") \
        .write.parquet(f"{tmp_path}/tables/transfer_requests.parquet")
    spark.createDataFrame([(1, "h", "/a/x.bin", False, 3, 0, b"abc")],
                          "file_id long, server string, path string, is_dir boolean, size_bytes long, modified_ms long, content binary") \
        .write.parquet(f"{tmp_path}/tables/remote_files.parquet")
    rows = P.bulk_transfer(spark, f"{tmp_path}/tables", f"{tmp_path}/run", in_place=True).collect()
    assert [r.status for r in rows] == ["copied"]
    assert (tmp_path / "wanted" / "x.bin").read_bytes() == b"abc"


def test_hosts_match_ignoring_ascii_case_only(spark):
    requests = spark.createDataFrame([(1, "ftp://KELVIN/d/"), (2, "ftp://Kelvin/d")], "request_id long, source_uri string")
    files = spark.createDataFrame([("kelvin", "/d/a", False, 1), ("KelviN", "/d/b", False, 1)],
                                  "server string, path string, is_dir boolean, size_bytes long")
    assert sorted((r.request_id, r.path) for r in X.file_listing(requests, files).collect()) == [(1, "/d/a"), (2, "/d/b")]


def test_ranges_are_fetched_once_and_again_when_the_source_changes(spark, tmp_path):
    """Two servers' files made up for the test; one changes between the second and the third run."""
    def tables(name, second):
        folder = str(tmp_path / name)
        files = [("h", "/d/a", False, 2500, 1, bytes(range(250)) * 10), ("h", "/d/b", False, len(second), len(second), second),
                 ("h", "/d/gone", False, 5, 1, None), ("h", "/d/empty", False, 0, 1, b"")]
        spark.createDataFrame(files, "server string, path string, is_dir boolean, size_bytes long, modified_ms long, content binary"
                              ).write.parquet(f"{folder}/remote_files.parquet")
        spark.createDataFrame([(1, "ftp://h/d/", "file:///x")], "request_id long, source_uri string, dest_uri string"
                              ).write.parquet(f"{folder}/transfer_requests.parquet")
        return folder

    out, old, new = str(tmp_path / "out"), tables("old", b"b" * 900), tables("new", b"c" * 1001)
    runs = [{r.source_path: (r.bytes, r.ranges, r.fetched_bytes) for r in P.transfer_in_ranges(spark, t, out, 1000).collect()}
            for t in (old, old, new)]
    assert runs[0] == {"/d/a": (2500, 3, 2500), "/d/b": (900, 1, 900), "/d/empty": (0, 0, 0)}
    assert runs[1] == {"/d/a": (2500, 3, 0), "/d/b": (900, 1, 0), "/d/empty": (0, 0, 0)}
    assert runs[2] == {"/d/a": (2500, 3, 0), "/d/b": (1001, 2, 1001), "/d/empty": (0, 0, 0)}
    with open(f"{out}/dest/x/b", "rb") as file:
        assert file.read() == b"c" * 1001
    assert sorted(os.listdir(f"{out}/dest/x")) == ["a", "b", "empty"]


def test_incremental_run_copies_what_changed(spark, sf001, tmp_path):
    got = {tuple(r)[:3]: (r.status, r.bytes) for r in P.transfer_incremental(spark, sf001, str(tmp_path)).collect()}
    full = {tuple(r)[:3]: (r.status, r.bytes) for r in P.bulk_transfer(spark, sf001).collect()}
    changed = {(r.server, r.path) for r in P.transfer_listing_changes(spark, sf001).collect()}
    want = {k: v if v[0] == "clash" or (k[0].lower(), k[1]) in changed else ("unchanged", 0) for k, v in full.items()}
    assert got == want and {s for s, _ in got.values()} >= {"unchanged", "copied"}
