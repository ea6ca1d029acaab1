"""Jobs over times keep running, and give the same other rows, when the data holds the least and greatest times."""

import json

import pytest
from pyspark.sql import functions as F

from cairn.functions.time import elapsed, iso_ms
from cairn.plans import joblog, sessions
from cairn.schemas import JOB_LOG_MESSAGE, LOG_ENTRY, LOG_LINE, POINT

from tests.helpers import canon

LEAST, GREATEST = -(2**63), 2**63 - 1
EXTREMES = [LEAST, LEAST + 808, -(10**16), 10**16, GREATEST - 1, GREATEST]
NOW = 1_772_600_000_000


def tables(spark, folder, times, name):
    """Small tables made up for the test: one job or session has the given times, another ordinary ones."""
    rows = [("usual", NOW + i * 5_000_000) for i in range(6)] + [(name, t) for t in times]
    request = json.dumps({"job": {"environment": {"worker_pools": [{"machine_type": "m", "num_workers": 2}]}}})
    frames = {
        "points": ([(t,) for _, t in rows], POINT),
        "log_entries": ([(i, "ab"[n % 2], n % 2 == 0, t) for n, (i, t) in enumerate(rows)], LOG_ENTRY),
        "job_messages": ([("p", i, None, "ab"[n % 2], t, None, request) for n, (i, t) in enumerate(rows)], JOB_LOG_MESSAGE)}
    for table, (values, schema) in frames.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{table}.parquet")
    lines = [(n, "f", json.dumps({"job_id": i, "timestamp_ms": t, "job_status": "a"})) for n, (i, t) in enumerate(rows)]
    (spark.createDataFrame(lines, "line_id long, source_file string, line string")
     .withColumn("arrival_ts", F.timestamp_millis(F.lit(NOW + 86_400_000))).select(*LOG_LINE.names)
     .write.parquet(f"{folder}/job_log_lines.parquet"))
    return folder


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    return (tables(spark, str(tmp_path_factory.mktemp("usual")), [], "odd"),
            tables(spark, str(tmp_path_factory.mktemp("extreme")), EXTREMES, "odd"))


@pytest.mark.parametrize("job", [
    joblog.late_log_lines, joblog.approx_distinct_jobs_per_hour, joblog.daily_job_status, joblog.job_status_durations,
    joblog.worker_demand_by_hour, joblog.job_summary_upsert, joblog.job_status_history, sessions.sliding_sessions,
    sessions.tumbling_sessions, sessions.session_count_per_window, sessions.daily_active_sessions, sessions.window_assignment,
    sessions.approx_distinct_sessions_per_window, sessions.window_points, sessions.window_report,
    joblog.job_summary_history, sessions.tumbling_window_points, sessions.gapped_window_points, sessions.window_point_counts, sessions.build_session,
], ids=lambda job: job.__name__)
def test_other_rows_stay_the_same(spark, folders, job):
    usual, extreme = ({canon(r) for r in job(spark, folder).collect()} for folder in folders)
    assert usual and usual <= extreme


def test_status_flow_and_spans(spark, folders):
    flow = sessions.session_status_flow(spark, folders[1]).collect()
    assert sum(r.transitions for r in flow) == 6 + len(EXTREMES)
    assert {r.quantile: r.span_ms for r in sessions.approx_session_span_quantiles(spark, folders[1]).collect()}[0.99] == GREATEST


def test_times_beyond_64_bits_and_the_calendar(spark):
    df = spark.createDataFrame([(LEAST, GREATEST), (GREATEST, LEAST), (3, 5)], "a long, b long")
    assert [r[0] for r in df.select(elapsed(F.col("a"), F.col("b"))).collect()] == [GREATEST, LEAST, 2]
    assert [r[0] for r in df.select(iso_ms(F.col("a"))).collect()] == [str(LEAST), str(GREATEST), "1970-01-01T00:00:00.003Z"]


def test_sessions_open_for_ever_count_on_every_day(spark, folders):
    usual, extreme = ({r.day: r for r in sessions.peak_open_sessions(spark, folder).collect()} for folder in folders)
    day = NOW // 86_400_000
    assert (usual[day].peak_sessions, extreme[day].peak_sessions, extreme[day].peak_ms) == (1, 2, usual[day].peak_ms)
    assert len(extreme) == len(usual) + 1
