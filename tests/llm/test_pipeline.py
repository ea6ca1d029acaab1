"""Every pipeline stage on small tables made up for the test, with odd rows and columns."""

import pytest

import corpus_pipeline as pipeline
from tests.llm.test_jobs import DOCS, PHRASE, prose

COLUMNS = "text string, `a.b` string, doc_id long, _dropped int, toxicity int, benchmark string, head string, text_sha256 int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PHRASE), (None, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def frame(spark, texts):
    return spark.createDataFrame([(t, "x", i, 1, None, "b", "h", 2) for i, t in texts], COLUMNS)


def test_stages_keep_rows_and_columns(spark, folder):
    near = prose(2000, 5)
    texts = [*DOCS.items(), (500, near), (501, near + " more"), (None, "no id"), (None, "no id"), (502, PHRASE)]
    docs = frame(spark, texts)
    ids = lambda df: sorted((r.doc_id for r in df.collect() if r.doc_id is not None))
    for name, stage in pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            kept = stage(spark, given, folder)
            assert kept.dtypes == docs.dtypes, name
            assert set(map(str, kept.collect())) <= set(map(str, given.collect()))
    copies = [i for i, t in DOCS.items() if any(j < i and (t or "").lower() == (u or "").lower() for j, u in DOCS.items())]
    assert set(ids(docs)) - set(ids(pipeline.drop_copies(spark, docs, folder))) == {*copies, 502}
    stayed = ids(pipeline.drop_near_copies(spark, docs, folder))
    assert 500 in stayed and 501 not in stayed
    clean = ids(pipeline.drop_benchmark_text(spark, docs, folder))
    assert 502 not in clean and 500 in clean
    pieces = pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == {i for i, _ in texts}
    assert pipeline.pack_sequences(spark, docs.limit(0), folder).collect() == []
