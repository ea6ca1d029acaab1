"""Reading Avro data under a later schema, against the Avro Java library that ships with Spark."""

import io
import json

import duckdb
import pytest

from cairn import schemas as SC
from cairn.plans import records as P
from cairn.sources import avro as AV
from cairn.sources.avro import codec as C
from cairn.sources.avro.resolution import SchemaMismatch, compile_reader


def record(name, fields, **more):
    return {"type": "record", "name": name, "namespace": "t", "fields": fields, **more}


def field(name, kind, **more):
    return {"name": name, "type": kind, **more}


OLD = record("Old", [
    field("gone", {"type": "array", "items": {"type": "map", "values": ["null", "string", "double"]}}),
    field("count", "int"), field("big", "long"), field("ratio", "float"), field("word", "string"), field("raw", "bytes"),
    field("kind", {"type": "enum", "name": "Kind", "symbols": ["A", "B", "C"]}),
    field("inner", record("Inner", [field("x", "int"), field("dropped", "string")])),
    field("list", {"type": "array", "items": "Inner"}), field("maybe", ["null", "int"]), field("sure", "int"),
    field("next", ["null", "Old"])])
NEW = record("New", [
    field("sure", ["null", "long"]), field("maybe", ["null", "double"]), field("added", ["string", "null"], default="é"),
    field("kind", {"type": "enum", "name": "Kind", "symbols": ["B", "A", "Z"], "default": "Z"}),
    field("list", {"type": "array", "items": record("Inside", [
        field("extra", {"type": "map", "values": "int"}, default={"k": 1}), field("y", "double", aliases=["x"])],
        aliases=["Inner"])}),
    field("inner", "Inside"), field("text", "string", aliases=["raw"]), field("word", "bytes"), field("ratio", "double"),
    field("big", "double"), field("amount", "long", aliases=["count"]), field("next", ["null", "New"])], aliases=["Old"])


def old(i, deeper=None):
    return {"gone": [{"a": None, "b": "x" * i, "c": 1.5}, {}], "count": -i, "big": 2**40 + i, "ratio": 0.25 * i, "word": "wörd",
            "raw": b"abc", "kind": "ABC"[i % 3], "inner": {"x": i, "dropped": "d"}, "list": [{"x": 2, "dropped": ""}] * i,
            "maybe": i if i % 2 else None, "sure": 7, "next": deeper}


def container(schema, rows):
    out = io.BytesIO()
    writer = C.ContainerWriter(out, json.dumps(schema), "deflate", block_records=3)
    for row in rows:
        writer.write(row)
    writer.close()
    return out.getvalue()


def plain(value):
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    return [plain(v) for v in value] if isinstance(value, list) else value.decode("latin-1") if isinstance(value, bytes) else value


def test_resolution_matches_the_java_library(spark, tmp_path):
    data = container(OLD, [old(i, old(i + 1)) for i in range(7)])
    header = C.read_header(data)
    decode = compile_reader(C.parse_schema(OLD), C.parse_schema(NEW))
    got = [plain(r) for r in C.read_records(data, header, decode)]
    (tmp_path / "old.avro").write_bytes(data)
    avro = spark._jvm.org.apache.avro
    reader = avro.file.DataFileReader(spark._jvm.java.io.File(str(tmp_path / "old.avro")),
                                      avro.generic.GenericDatumReader(None, avro.Schema.Parser().parse(json.dumps(NEW))))
    want = []
    while reader.hasNext():
        want.append(json.loads(reader.next().toString()))
    reader.close()
    assert got == want and len(got) == 7


@pytest.mark.parametrize("new", [
    record("Other", []), "string", record("Old", [field("lacking", "int")]), record("Old", [field("word", "int")]),
    record("Old", [field("count", {"type": "enum", "name": "Kind", "symbols": ["A"]})]),
    record("Old", [field("inner", record("Stranger", []))])])
def test_misfits_are_rejected_before_reading(new):
    with pytest.raises(SchemaMismatch):
        compile_reader(C.parse_schema(OLD), C.parse_schema(new))


def test_unread_fields_are_not_decoded():
    """The text of a field that isn't asked for is made up to be no text at all."""
    schema = record("R", [field("a", "string"), field("b", "int")])
    data = b"\x04\xff\xfe" + b"\x08"
    only_b = compile_reader(C.parse_schema(schema), C.parse_schema(record("R", [field("b", "int")])))
    assert only_b(C.Reader(data)) == {"b": 4}
    with pytest.raises(UnicodeDecodeError):
        compile_reader(C.parse_schema(schema), C.parse_schema(schema))(C.Reader(data))


def test_renamed_fields_of_old_files(spark, tmp_path):
    messages = [{**dict.fromkeys(SC.MESSAGE_FIELDS), "job_id": "j", "create_workflow_job_request": "{}"}]
    data = container(json.loads(SC.AVRO_JOB_LOG_MESSAGE), messages)
    (tmp_path / "m.avro").write_bytes(data)
    for table in (AV.read_avro(spark, str(tmp_path), SC.AVRO_JOB_LOG_MESSAGE_2),
                  AV.decode_files(AV.read_files(spark, str(tmp_path)), SC.AVRO_JOB_LOG_MESSAGE_2)):
        assert [(r.job_id, r.create_request, r.schema_version) for r in table.collect()] == [("j", "{}", 2)]


def test_evolved_scan(spark, sf001, odd, tmp_path):
    for tables in (sf001, odd):
        want = []
        for fid, content in duckdb.sql(f"SELECT file_id, content FROM '{tables}/avro_files.parquet'").fetchall():
            if C.inspect_container(bytes(content))[0::2] == ("records.LeftAndRight", True):
                want += [(fid, ("count", float(r["right"]["right_value"])), (r["left"]["left_value"],), ("archive", 1))
                         for r in C.decode_container(bytes(content))[2]]
        got = P.avro_evolved_scan(spark, tables)
        assert got.dtypes == [("file_id", "bigint"), ("right_side", "struct<unit:string,value:double>"),
                              ("left", "struct<left_value:bigint>"), ("origin", "struct<system:string,version:int>")]
        assert sorted((r[0], *map(tuple, r[1:])) for r in got.collect()) == sorted(want)


def test_one_pass_gives_records_and_failed_files(spark, tmp_path):
    good = container(json.loads(SC.AVRO_LEFT), [{"left_value": 1}, {"left_value": 2}])
    files = spark.createDataFrame([(1, good), (2, good[:-4]), (3, b"?"), (4, None)], "file_id long, content binary")
    records = AV.split_scan(AV.decode_files(files, SC.AVRO_LEFT, failures=True), str(tmp_path))
    assert sorted(map(tuple, records.collect())) == [(1, 1), (1, 2)]
    failed = spark.read.parquet(f"{tmp_path}/failed_files").collect()
    assert sorted(map(tuple, failed)) == [(2, "records.Left", "deflate"), (3, None, None), (4, None, None)]
    with pytest.raises(Exception, match="lacks other"):
        strict = json.dumps({"type": "record", "name": "Left", "namespace": "records", "fields": [field("other", "int")]})
        AV.decode_files(files, strict).collect()
