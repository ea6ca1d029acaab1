"""Small hand-built inputs with known outputs, including odd rows (nulls, ties,
repeats) for each rule the jobs follow."""

from pyspark.sql import Row
from pyspark.sql import functions as F

from cairn.operators import joblog as J
from cairn.operators import records as R
from cairn.operators import sessions as S
from cairn.operators import windows as W
from cairn.schemas import AVRO_JOB_LOG_MESSAGE, JOB_LOG_MESSAGE, LOG_ENTRY, POINT

T0 = 1426320000000  # 2015-03-14T08:00:00Z
H = 3_600_000


def msgs(spark, rows):
    return spark.createDataFrame(rows, JOB_LOG_MESSAGE)


def m(job_id=None, project_id=None, job_status=None, ts=None, workflow_status=None, request=None):
    return (project_id, job_id, None, job_status, ts, workflow_status, request)


def test_job_summary_of_one_job(spark):
    df = msgs(spark, [m("1", "my-project", request=""), m("1", job_status="started", ts=1),
                      m("1", job_status="finished", ts=2), m("1", workflow_status="startedWorkflow", ts=1),
                      m("1", workflow_status="finishedWorkflow", ts=2)])
    rows = J.job_summary(df).collect()
    assert rows == [Row(project_id="my-project", job_id="1", job_name=None,
                        job_status=Row(timestamp_ms=2, status="finished"),
                        workflow_status=Row(timestamp_ms=2, status="finishedWorkflow"))]


def test_summary_edge_cases(spark):
    df = msgs(spark, [
        m("tie", job_status="a", ts=5), m("tie", job_status="b", ts=5), m("tie", job_status="z", ts=4),
        m("two", "p2", request=""), m("two", "p1", request="{}"), m("two", None, request=""),
        m("orphan", job_status="x", ts=1),
        m("create-only", "p", request=""),
        m(None, "p", job_status="x", ts=1, request=""),          # no job id
        m("no-ts", job_status="x", workflow_status="y"),         # statuses without a time
        m("empty", job_status="", ts=3),
        m("min", job_status="first", ts=-(2**63)),
    ])
    got = {r.job_id: r for r in J.job_summary(df).collect()}
    assert set(got) == {"tie", "two", "orphan", "create-only", "empty", "min"}
    assert got["tie"].job_status == Row(timestamp_ms=5, status="b")
    assert got["two"].project_id == "p1"
    assert got["orphan"].project_id is None and got["orphan"].job_status.status == "x"
    assert got["create-only"].job_status is None and got["create-only"].workflow_status is None
    assert got["empty"].job_status.status == ""
    assert got["min"].job_status.timestamp_ms == -(2**63)
    orphans = J.job_summary(df, null_orphan_ids=True).where(F.col("job_id").isNull()).count()
    assert orphans == 4  # tie, orphan, empty and min sent no create message


def test_split_routes_one_message_to_three_outputs(spark):
    df = msgs(spark, [m("j", "p", job_status="", ts=7, workflow_status="w", request=""), m(None, job_status="x", ts=1)])
    got = sorted(tuple(r) for r in J.split_job_log(df).collect())
    assert got == [("create", "j", "p", None, None), ("job", "j", None, 7, ""), ("workflow", "j", None, 7, "w")]


def test_build_session_group(spark):
    e = spark.createDataFrame([("session", "start", True, 0), ("session", "running", True, 1),
                               ("session", "done", True, 2), ("nostart", "x", False, 5)], LOG_ENTRY)
    assert [tuple(r) for r in S.build_session(e).collect()] == [("session", "done", 0, 2)]


def test_sliding_sessions_48_windows(spark):
    e = spark.createDataFrame([("Session0", "Status0", True, T0), ("Session0", "Status1", False, T0 + 36 * H),
                               ("Session0", "Status2", False, T0 + 72 * H)], LOG_ENTRY)
    rows = S.windowed_sessions(e, 48 * H, H).collect()
    assert len(rows) == 48
    s0 = [r for r in rows if r.status == "Status0"]
    s1 = [r for r in rows if r.status == "Status1"]
    assert len(s0) == 36 and len(s1) == 12
    assert {r.window_start_ms for r in s0} == {T0 - k * H for k in range(12, 48)}
    assert all(r.start_time == T0 and r.end_time == T0 + 36 * H for r in s1)


def test_session_status_ties_and_null(spark):
    e = spark.createDataFrame([("s", None, True, 10), ("s", "b", False, 10), ("s", "a", False, 10),
                               ("t", None, True, 3), ("s", "b", False, 10)], LOG_ENTRY)
    got = {r.session_id: r for r in S.build_session(e).collect()}
    assert got["s"].status == "b" and got["t"].status is None


def test_window_points_and_report(spark):
    pts = spark.createDataFrame([(T0,), (T0 + H,), (T0 + 2 * H,)], POINT)
    wp = W.sort_windows(W.window_points(pts, 2 * H, H)).collect()
    assert [(r.max_timestamp, r.timestamps) for r in wp] == [
        (1426323599999, [T0]), (1426327199999, [T0, T0 + H]),
        (1426330799999, [T0 + H, T0 + 2 * H]), (1426334399999, [T0 + 2 * H])]
    report = W.window_report(W.window_points(pts, 2 * H, H), 2 * H).orderBy("max_timestamp").first()
    assert report.line == "[2015-03-14T07:00:00.000Z, 2015-03-14T09:00:00.000Z): 2015-03-14T08:00:00.000Z"


def test_window_edges_and_gaps(spark):
    pts = spark.createDataFrame([(0,), (H - 1,), (H,), (2 * H - 1,), (-1,)], POINT)
    gapped = {r.max_timestamp: r.timestamps for r in W.window_points(pts, H, 2 * H).collect()}
    assert gapped == {H - 1: [0, H - 1]}  # H, 2H-1 and -1 fall in gaps
    tumbling = {r.max_timestamp: r.timestamps for r in W.window_points(pts, H, H).collect()}
    assert tumbling == {H - 1: [0, H - 1], 2 * H - 1: [H, 2 * H - 1], -1: [-1]}


def test_sum_by_record_is_exact(spark):
    df = spark.createDataFrame([(1,)] * 10 + [(2**31 - 1,)] * 3 + [(0,)] + [(-(2**31),)] * 2, "left_value int")
    got = dict(tuple(r) for r in R.sum_by_record(df).collect())
    assert got == {1: 10, 2**31 - 1: 3 * (2**31 - 1), 0: 0, -(2**31): -2 * 2**31}


def test_records_json_round_trip(spark):
    rows = [m("1", "p", "é", 5, None, ""), m(None, None, None, None, None, None), m("1", "p", "é", 5, None, "")]
    df = msgs(spark, rows)
    enc = R.records_to_json(df, AVRO_JOB_LOG_MESSAGE).collect()
    assert enc[0].json == enc[2].json != enc[1].json
    assert enc[1].json == ('{"project_id":null,"job_id":null,"job_name":null,"job_status":null,'
                           '"timestamp_ms":null,"workflow_status":null,"create_workflow_job_request":null}')
    assert '"timestamp_ms":{"long":5}' in enc[0].json and '"job_status":{"string":"é"}' in enc[0].json
    back = R.records_from_json(R.records_to_json(df, AVRO_JOB_LOG_MESSAGE), AVRO_JOB_LOG_MESSAGE)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_widen_union(spark):
    df = spark.createDataFrame(
        [("records.Left", (3,), None), ("records.Right", None, (11,)), ("records.Middle", (1,), None),
         ("records.left", (1,), None), ("Left", (1,), None), ("records.Left", None, None)],
        "record_type string, left struct<left_value:int>, right struct<right_value:int>")
    got = sorted(((r.left.left_value, r.right.right_value) for r in R.widen_union(df).collect()), key=str)
    assert got == sorted([(3, -1), (-1, 11), (None, -1)], key=str)


def test_report_times_ignore_session_zone(spark):
    from cairn.functions.time import iso_ms
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # 02:30Z on 2026-03-08 is a wall-clock time that does not exist in Los Angeles.
        df = spark.createDataFrame([(1772937000000,), (-1,), (0,)], "ms long")
        got = [r.s for r in df.select(iso_ms(F.col("ms")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2026-03-08T02:30:00.000Z", "1969-12-31T23:59:59.999Z", "1970-01-01T00:00:00.000Z"]


def test_window_points_from_a_list(spark, tmp_path):
    from cairn.plans.sessions import window_points_from_list
    from cairn.sources.avro import decode_files, read_files
    from cairn.schemas import AVRO_WINDOW_POINTS
    out = str(tmp_path / "wp")
    got = window_points_from_list(spark, [T0, T0 + H, T0 + 2 * H], out)
    assert got.count() == 4
    written = decode_files(read_files(spark, out), AVRO_WINDOW_POINTS).orderBy("max_timestamp").collect()
    assert [(r.max_timestamp, r.timestamps) for r in written][1] == (1426327199999, [T0, T0 + H])


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tests.helpers import multiset
    msgs_df = spark.read.parquet(f"{sf001}/job_messages.parquet")
    entries = spark.read.parquet(f"{sf001}/log_entries.parquet")
    for layout in (lambda d: d.repartition(1), lambda d: d.repartition(13),
                   lambda d: d.repartition(5, d.columns[-1]).sortWithinPartitions(F.rand(7))):
        assert multiset(J.job_summary(layout(msgs_df)).collect()) == multiset(J.job_summary(msgs_df).collect())
        assert (multiset(S.windowed_sessions(layout(entries), 48 * H, H).collect())
                == multiset(S.windowed_sessions(entries, 48 * H, H).collect()))
