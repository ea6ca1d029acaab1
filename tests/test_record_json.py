"""Nested records as Avro JSON, against the Avro Java library and as a round trip."""

import json

import pytest

from cairn import schemas as SC
from cairn.functions.records import from_avro_json, to_avro_json
from cairn.plans import joblog, records as P
from pyspark.sql import functions as F

from tests.helpers import multiset

NESTED = json.dumps({"type": "record", "name": "Outer", "namespace": "t", "fields": [
    {"name": "inner", "type": ["null", {"type": "record", "name": "Inner", "fields": [
        {"name": "n", "type": "long"}, {"name": "tags", "type": {"type": "array", "items": ["null", "string"]}}]}]},
    {"name": "by_name", "type": {"type": "map", "values": "Inner"}}, {"name": "raw", "type": "bytes"},
    {"name": "ok", "type": ["boolean", "null"]}]})


def test_nested_values_match_the_java_library(spark):
    rows = [((2**62, ["a\"\n\r é", None, ""]), {"k.1": (1, [])}, bytes(range(256)), None), (None, {}, b"", False)]
    df = spark.createDataFrame(rows, "inner struct<n:long,tags:array<string>>, by_name map<string,struct<n:long,tags:array<string>>>, "
                                     "raw binary, ok boolean")
    encoded = df.select("*", to_avro_json(NESTED).alias("json"))
    back = encoded.select(from_avro_json(F.col("json"), NESTED).alias("r")).select("r.*")
    assert back.dtypes == df.dtypes and multiset(back.collect()) == multiset(df.collect())
    avro = spark._jvm.org.apache.avro
    schema = avro.Schema.Parser().parse(NESTED)
    for text in [r.json for r in encoded.collect()]:
        record = avro.generic.GenericDatumReader(schema).read(None, avro.io.DecoderFactory.get().jsonDecoder(schema, text))
        out = spark._jvm.java.io.ByteArrayOutputStream()
        encoder = avro.io.EncoderFactory.get().jsonEncoder(schema, out)
        avro.generic.GenericDatumWriter(schema).write(record, encoder)
        encoder.flush()
        assert json.loads(out.toString("UTF-8")) == json.loads(text)


def test_unions_of_several_types_are_refused():
    schema = '{"type": "record", "name": "U", "fields": [{"name": "u", "type": ["null", "long", "string"]}]}'
    with pytest.raises(TypeError, match="long, string"):
        from_avro_json(F.lit("{}"), schema)


def test_summaries_survive_the_round_trip(spark, sf001, odd, tmp_path):
    for name, tables in (("a", sf001), ("b", odd)):
        out = str(tmp_path / name)
        got = P.job_summary_to_json(spark, tables, out)
        summary = joblog.job_summary(spark, tables)
        assert multiset(P.load_job_summaries(spark, out).drop("json").collect()) == multiset(summary.collect())
        assert got.columns == ["job_id", "json"] and got.count() == summary.count()
    first = json.loads(got.where("json LIKE '%JobStatus%'").first().json)
    assert list(first) == [f.name for f in SC.JOB_SUMMARY.fields]
    assert set(first["job_status"]) == {"records.jobs.JobStatus"}
