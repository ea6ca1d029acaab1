"""Avro containers: the codec, Spark scans over file tables, the writer, and
interoperation with the Avro Java library that ships with Spark."""

import glob
import io
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from cairn import schemas as SC
from cairn.plans import records as P
from cairn.sources import avro as AV

from tests.helpers import multiset
from cairn.sources.avro import codec as C
from cairn.sources.avro.reader import listed_uri

ALL_TYPES = json.dumps({
    "type": "record", "name": "All", "namespace": "t", "fields": [
        {"name": "b", "type": "boolean"}, {"name": "i", "type": "int"}, {"name": "l", "type": "long"},
        {"name": "f", "type": "float"}, {"name": "d", "type": "double"}, {"name": "s", "type": "string"},
        {"name": "y", "type": "bytes"}, {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}},
        {"name": "x", "type": {"type": "fixed", "name": "X", "size": 2}},
        {"name": "a", "type": {"type": "array", "items": "long"}},
        {"name": "m", "type": {"type": "map", "values": ["null", "string"]}},
        {"name": "n", "type": ["null", {"type": "record", "name": "In", "fields": [{"name": "v", "type": "int"}]}]},
    ]})


@pytest.mark.parametrize("codec", ["null", "deflate", "bzip2", "xz", "zstandard"])
def test_codec_round_trip(codec):
    recs = [{"b": True, "i": -(2**31), "l": 2**63 - 1, "f": 1.5, "d": -2.25, "s": "é\u0000x", "y": b"\x00\xff",
             "e": "B", "x": b"ab", "a": [1, -2, 3], "m": {"k": None, "z": "v"}, "n": {"v": 7}},
            {"b": False, "i": 0, "l": -1, "f": 0.0, "d": 0.0, "s": "", "y": b"", "e": "A", "x": b"\x00\x00",
             "a": [], "m": {}, "n": None}] * 3
    buf = io.BytesIO()
    w = C.ContainerWriter(buf, ALL_TYPES, codec, block_records=2)
    for r in recs:
        w.write(r)
    w.close()
    header, schema, back = C.decode_container(buf.getvalue())
    assert header.codec == codec and back == recs
    assert C.inspect_container(buf.getvalue()) == ("t.All", codec, True, 6)
    assert C.inspect_container(buf.getvalue()[:-3])[2] is False


def test_inventory_matches_codec(spark, sf001):
    files = duckdb.sql(f"SELECT file_id, content FROM '{sf001}/avro_files.parquet'").fetchall()
    want = {fid: C.inspect_container(bytes(c)) for fid, c in files}
    got = {r.file_id: (r.schema_name, r.codec, r.ok, r.records)
           for r in P.avro_file_inventory(spark, sf001).collect()}
    assert got == want


def test_left_scan_matches_brute_force(spark, sf001):
    files = duckdb.sql(f"SELECT file_id, content FROM '{sf001}/avro_files.parquet'").fetchall()
    want = []
    for fid, c in files:
        try:
            _, schema, recs = C.decode_container(bytes(c))
        except C.AvroError:
            continue
        if C.schema_label(schema) == "records.Left":
            want += [(fid, r["left_value"]) for r in recs]
    got = [tuple(r) for r in P.avro_scan(spark, sf001).collect()]
    assert sorted(got) == sorted(want) and want


def test_damaged_file_gives_no_rows(spark):
    buf = io.BytesIO()
    w = C.ContainerWriter(buf, SC.AVRO_LEFT, "deflate", block_records=2)
    for v in range(5):
        w.write({"left_value": v})
    w.close()
    good = buf.getvalue()
    # Truncated copies made up for the test: one loses its last block's tail, one its header.
    df = spark.createDataFrame([(1, "a", good), (2, "b", good[:-5]), (3, "c", good[:30])],
                               "file_id long, path string, content binary")
    rows = AV.decode_files(df, SC.AVRO_LEFT).collect()
    assert sorted(r.left_value for r in rows) == list(range(5)) and {r.file_id for r in rows} == {1}
    assert {r.file_id for r in AV.failed_files(df).collect()} == {2, 3}


def test_failed_union_files_are_listed_in_any_order(spark):
    left, right = json.loads(SC.AVRO_LEFT), json.loads(SC.AVRO_RIGHT)
    files = []
    for i, schema in enumerate([[left, right], [right, left], left, json.loads(SC.AVRO_SUM)]):
        buf = io.BytesIO()
        C.ContainerWriter(buf, json.dumps(schema), "null").close()
        files.append((i, buf.getvalue() + b"\x02"))  # a block made up for the test, cut after its count
    df = spark.createDataFrame([*files, (4, b"Obj"), (5, None)], "file_id long, content binary")
    assert {r.file_id for r in AV.failed_files(df, ["records.Left", "records.Right"]).collect()} == {0, 1, 2, 4, 5}
    assert {r.file_id for r in AV.failed_files(df, ["records.Left"]).collect()} == {2, 4, 5}


def test_listed_paths_keep_their_store():
    assert listed_uri("hdfs://name:8020/a", "/a/x.avro") == "hdfs://name:8020/a/x.avro"
    assert listed_uri("s3://bucket/a", "bucket/a/x.avro") == "s3://bucket/a/x.avro"
    assert listed_uri("/a", "/a/x.avro") == listed_uri("file:///a", "/a/x.avro") == "/a/x.avro"


def _java_read(spark, path):
    jvm = spark._jvm
    reader = jvm.org.apache.avro.file.DataFileReader(jvm.java.io.File(path),
                                                     jvm.org.apache.avro.generic.GenericDatumReader())
    out = []
    while reader.hasNext():
        out.append(reader.next().toString())
    reader.close()
    return out


@pytest.mark.parametrize("codec", ["null", "deflate"])
def test_written_files_read_by_avro_library(spark, codec):
    folder = tempfile.mkdtemp(prefix="cairn-test-")
    values = [0, 1, -1, 2**31 - 1, -(2**31)] * 40
    df = spark.createDataFrame([(v,) for v in values], "left_value int").repartition(3)
    AV.write_avro(df, f"{folder}/out", SC.AVRO_LEFT, codec)
    paths = glob.glob(f"{folder}/out/*.avro")
    assert paths and not os.path.exists(f"{folder}/out/_temporary")
    read = [json.loads(t)["left_value"] for p in paths for t in _java_read(spark, p)]
    assert sorted(read) == sorted(values)
    back = AV.decode_files(AV.read_files(spark, f"{folder}/out"), SC.AVRO_LEFT).collect()
    assert sorted(r.left_value for r in back) == sorted(values)


def test_reads_files_written_by_avro_library(spark):
    jvm = spark._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(SC.AVRO_JOB_LOG_MESSAGE)
    folder = tempfile.mkdtemp(prefix="cairn-test-")
    path = f"{folder}/m.avro"
    writer = jvm.org.apache.avro.file.DataFileWriter(jvm.org.apache.avro.generic.GenericDatumWriter(schema))
    writer.setCodec(jvm.org.apache.avro.file.CodecFactory.deflateCodec(6))
    writer.create(schema, jvm.java.io.File(path))
    rec = jvm.org.apache.avro.generic.GenericData.Record(schema)
    rec.put("job_id", "j1")
    rec.put("timestamp_ms", 1_700_000_000_123)  # above 2**31, so it crosses as a long
    rec.put("job_status", "done")
    writer.append(rec)
    writer.close()
    rows = AV.decode_files(AV.read_files(spark, folder), SC.AVRO_JOB_LOG_MESSAGE).collect()
    assert [(r.job_id, r.timestamp_ms, r.job_status, r.project_id) for r in rows] == [("j1", 1_700_000_000_123, "done", None)]
    js = AV.avro_json(AV.read_files(spark, folder)).first().json
    assert json.loads(js) == {"project_id": None, "job_id": {"string": "j1"}, "job_name": None,
                              "job_status": {"string": "done"}, "timestamp_ms": {"long": 1_700_000_000_123},
                              "workflow_status": None, "create_workflow_job_request": None}


def test_union_scan_and_merge(spark, sf001):
    files = duckdb.sql(f"SELECT file_id, content FROM '{sf001}/avro_files.parquet'").fetchall()
    want = []
    for fid, c in files:
        try:
            _, schema, recs = C.decode_container(bytes(c), tagged=True)
        except C.AvroError:
            continue
        label = C.schema_label(schema)
        if label not in ("records.Left", "records.Right", "records.Left|records.Right"):
            continue
        for r in recs:
            name = r[1].name if isinstance(r, tuple) else schema.name
            r = r[2] if isinstance(r, tuple) else r
            want.append((r.get("left_value", -1), r.get("right_value", -1)) if name.endswith("Left")
                        else (-1, r["right_value"]))
    merged = [(r.left.left_value, r.right.right_value) for r in P.union_merge(spark, sf001).collect()]
    assert sorted(merged) == sorted(want) and want
    scan = P.avro_union_scan(spark, sf001).collect()
    assert len(scan) == len(want)


def test_schema_census_adds_up(spark, sf001):
    files = duckdb.sql(f"SELECT file_id, content FROM '{sf001}/avro_files.parquet'").fetchall()
    want = {}
    for _, c in files:
        label, _, ok, n = C.inspect_container(bytes(c))
        f, bad, recs = want.get(label, (0, 0, 0))
        want[label] = (f + 1, bad + (not ok), recs + (n or 0))
    got = {r.schema_name: (r.files, r.failed_files, r.records) for r in P.avro_schema_census(spark, sf001).collect()}
    assert got == want


def test_scan_by_writer_schema_is_typed(spark, sf001):
    tables = AV.scan_by_writer_schema(P._files(spark, sf001))
    assert set(tables) == {"records.Left", "records.Right", "records.LeftAndRight", "records.jobs.JobLogMessage"}
    lr = tables["records.LeftAndRight"]
    assert lr.schema["left"].dataType.simpleString() == "struct<left_value:int>"
    inv = {r.file_id: r for r in P.avro_file_inventory(spark, sf001).collect()}
    for label, df in tables.items():
        want = sum(r.records for r in inv.values() if r.ok and r.schema_name == label)
        assert df.count() == want


@pytest.mark.parametrize("split", [64, 200, 1 << 20])
def test_split_reader_reads_every_block_once(spark, tmp_path, split):
    folder = str(tmp_path / "many")
    os.makedirs(folder)
    values = list(range(-500, 1500))
    for name, codec in (("a.avro", "deflate"), ("b.avro", "null")):
        with open(os.path.join(folder, name), "wb") as out:
            w = C.ContainerWriter(out, SC.AVRO_LEFT, codec, block_records=37)
            for v in values:
                w.write({"left_value": v})
            w.close()
    df = AV.read_avro(spark, folder, SC.AVRO_LEFT, split_bytes=split)
    assert df.rdd.getNumPartitions() >= (2 if split < 1000 else 1)
    assert sorted(r.left_value for r in df.collect()) == sorted(values * 2)


def test_split_reader_on_round_trip_output(spark, sf001, tmp_path):
    out = str(tmp_path / "rt")
    P.avro_round_trip(spark, sf001, out)
    back = AV.read_avro(spark, f"{out}/files", SC.AVRO_LEFT, split_bytes=512)
    want = spark.read.parquet(f"{sf001}/left_records.parquet")
    assert sorted(r.left_value for r in back.collect()) == sorted(r.left_value for r in want.collect())


def test_every_type_reads_into_spark(spark, tmp_path):
    schema = json.loads(ALL_TYPES)
    schema["fields"].append({"name": "u", "type": ["null", "long", "string"]})
    text = json.dumps(schema)
    recs = [{"b": True, "i": 1, "l": 2, "f": 1.5, "d": 2.5, "s": "x", "y": b"\x01", "e": "B", "x": b"ab",
             "a": [1, 2], "m": {"k": "v", "n": None}, "n": {"v": 3}, "u": 7},
            {"b": False, "i": 0, "l": 0, "f": 0.0, "d": 0.0, "s": "", "y": b"", "e": "A", "x": b"\x00\x00",
             "a": [], "m": {}, "n": None, "u": "seven"},
            {"b": False, "i": 0, "l": 0, "f": 0.0, "d": 0.0, "s": "", "y": b"", "e": "A", "x": b"\x00\x00",
             "a": [], "m": {}, "n": None, "u": None}]
    with open(tmp_path / "t.avro", "wb") as out:
        w = C.ContainerWriter(out, text, "deflate")
        for r in recs:
            w.write(r if not isinstance(r["u"], str) else {**r, "u": {"__branch__": 2, "value": r["u"]}})
        w.close()
    for df in (AV.read_avro(spark, str(tmp_path), text),
               AV.decode_files(AV.read_files(spark, str(tmp_path)), text).drop("file_id")):
        rows = df.orderBy(F.col("u.member0").desc_nulls_last()).collect()
        assert [r.u.asDict() if r.u else None for r in rows] == [
            {"member0": 7, "member1": None}, {"member0": None, "member1": "seven"}, None]
        first = rows[0]
        assert (first.e, bytes(first.x), first.a, first.m, first.n.v) == ("B", b"ab", [1, 2], {"k": "v", "n": None}, 3)


def test_union_column_round_trips_through_writer(spark, tmp_path):
    schema = ('{"type": "record", "name": "U", "namespace": "t", "fields": ['
              '{"name": "u", "type": ["null", "long", "string"]}]}')
    df = spark.createDataFrame([((5, None),), ((None, "five"),), (None,)],
                               "u struct<member0:bigint, member1:string>")
    AV.write_avro(df, str(tmp_path / "u"), schema, files=1)
    back = AV.read_avro(spark, str(tmp_path / "u"), schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_archive_upgrade_keeps_every_message(spark, sf001, tmp_path):
    out = str(tmp_path / "upgrade")
    for _ in range(2):  # a rerun replaces the first output
        got = P.avro_archive_upgrade(spark, sf001, out, files_out=2)
    assert got.columns == ["project_id", "job_id", "job_status", "timestamp_ms", "workflow_status",
                           "create_request", "schema_version"]
    kept = got.columns[:5]
    want = (AV.decode_files(spark.read.parquet(f"{sf001}/avro_files.parquet"), SC.AVRO_JOB_LOG_MESSAGE)
            .select(*kept, "create_workflow_job_request", F.lit(2)))
    assert want.count() > 0
    assert multiset(got.collect()) == multiset(want.collect())
    assert P.avro_archive_upgrade(spark, sf001, str(tmp_path / "none"), pattern="*.txt").count() == 0


def test_generic_scan_matches_brute_force(spark, sf001):
    want = []
    for fid, content in duckdb.sql(f"SELECT file_id, content FROM '{sf001}/avro_files.parquet'").fetchall():
        try:
            _, schema, records = C.decode_container(bytes(content))
        except C.AvroError:
            continue
        branch = {"left_value": "records.Left", "right_value": "records.Right"}
        for i, record in enumerate(records):
            name = branch[next(iter(record))] if schema.type == "union" else schema.name
            want.append((fid, name, i, json.dumps(record, ensure_ascii=False, separators=(",", ":"))))
    assert sorted(map(tuple, P.avro_scan_generic(spark, sf001).collect())) == sorted(want) and want
