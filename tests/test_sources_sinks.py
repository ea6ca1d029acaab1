"""Sources and sinks: JSON text files, sharded Avro output, text reports,
record equality and grouped lists."""

import glob
import os

from pyspark.sql import functions as F

from cairn import schemas as SC
from cairn.functions.records import records_equal
from cairn.plans import records as P
from cairn.plans import sessions as S
from cairn.sources import avro as AV


def test_sharded_avro_sink_writes_at_most_n_files(spark, tmp_path):
    df = spark.range(1000).select(F.col("id").cast("int").alias("left_value"))
    AV.write_avro(df, str(tmp_path / "three"), SC.AVRO_LEFT, files=3)
    assert 1 <= len(glob.glob(str(tmp_path / "three" / "*.avro"))) <= 3
    back = AV.decode_files(AV.read_files(spark, str(tmp_path / "three")), SC.AVRO_LEFT)
    assert back.count() == 1000 and back.agg(F.sum("left_value")).first()[0] == sum(range(1000))


def test_window_report_text_is_ordered(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    rows = S.window_report(spark, sf001, out).orderBy("max_timestamp").collect()
    text = []
    for path in sorted(glob.glob(os.path.join(out, "text", "part-*"))):
        with open(path, encoding="utf-8") as f:
            text += f.read().splitlines()
    assert text == [r.line for r in rows]


def test_avro_to_json_text_files(spark, sf001, tmp_path):
    out = str(tmp_path / "j")
    rows = P.avro_to_json(spark, sf001, out).count()
    lines = sum(1 for p in glob.glob(os.path.join(out, "json", "part-*")) for _ in open(p, encoding="utf-8"))
    assert rows == lines > 0
    assert os.path.isdir(os.path.join(out, "failed_files"))


def test_records_equal_treats_null_as_equal(spark):
    df = spark.createDataFrame([("a", None, "a", None), ("a", None, "a", "x"), (None, None, None, None)],
                               "l1 string, l2 string, r1 string, r2 string")
    got = [r.eq for r in df.select(records_equal([F.col("l1"), F.col("l2")],
                                                 [F.col("r1"), F.col("r2")]).alias("eq")).collect()]
    assert got == [True, False, True]


def test_avro_rerun_is_read_without_the_earlier_records(spark, tmp_path):
    from cairn import schemas
    from cairn.sources import avro
    rows = lambda n: spark.range(n).selectExpr("CAST(id AS INT) AS left_value")
    for n, parts in ((100, 6), (40, 2), (40, 2)):
        avro.write_avro(rows(n).repartition(parts), str(tmp_path), schemas.AVRO_LEFT)
        got = avro.read_avro(spark, str(tmp_path), schemas.AVRO_LEFT)
        assert sorted(r.left_value for r in got.collect()) == list(range(n))


def test_avro_rerun_leaves_all_earlier_files_alone(spark, tmp_path):
    from cairn import schemas
    from cairn.sources import avro
    (tmp_path / "someone-elses.avro").write_bytes(b"not ours")
    write = lambda n: avro.write_avro(spark.range(n).selectExpr("CAST(id AS INT) AS left_value"), str(tmp_path), schemas.AVRO_LEFT)
    write(30)
    before = {p.name: p.read_bytes() for p in tmp_path.iterdir() if p.is_file()}
    write(5)
    assert before.items() <= {p.name: p.read_bytes() for p in tmp_path.iterdir() if p.is_file()}.items()
