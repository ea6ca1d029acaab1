"""Physical plans: one shuffle for the summary and the sessions, filters and
column pruning at the scan, and no Python stage in the built-in operators."""

import glob
import json
import os
from datetime import datetime

from cairn.plans import joblog, sessions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_summary_is_one_aggregate_with_one_exchange(spark, sf001):
    from cairn.operators import joblog as J
    df = J.job_summary(spark.read.parquet(f"{sf001}/job_messages.parquet"))
    p = plan(df)
    assert p.count("Exchange") == 1 and "Join" not in p and "Python" not in p
    assert "PushedFilters: [IsNotNull(job_id)" in p


def test_parse_reads_only_what_it_needs(spark, sf001):
    p = plan(joblog.terminal_status_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in p and "Python" not in p


def test_sessions_and_windows_stay_in_the_jvm(spark, sf001):
    for df in (sessions.sliding_sessions(spark, sf001), sessions.window_point_counts(spark, sf001),
               sessions.approx_distinct_sessions_per_window(spark, sf001)):
        assert "Python" not in plan(df) and "ArrowEval" not in plan(df)


def test_command_line_runner_lists_and_runs_jobs(spark, sf001, tmp_path):
    from cairn.__main__ import jobs, main
    names = set(jobs())
    assert {"job_summary", "sliding_sessions", "union_merge", "bulk_transfer", "window_report"} <= names
    assert main(["sum_by_record", sf001, "--out", str(tmp_path / "o")]) == 0
    assert spark.read.parquet(str(tmp_path / "o" / "result")).count() > 0


def test_upsert_day_by_day_equals_one_pass(spark, tmp_path):
    import os
    from cairn.plans import joblog as P
    from tests.helpers import multiset
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    one = multiset(P.job_summary_upsert(spark, small, str(tmp_path / "one")).collect())
    daily = multiset(P.job_summary_upsert(spark, small, str(tmp_path / "daily"), day_by_day=True).collect())
    # Merging every day again rewrites the same folders and changes nothing.
    again = multiset(P.job_summary_upsert(spark, small, str(tmp_path / "daily"), day_by_day=True).collect())
    assert one == daily == again
    assert one == multiset(P.job_summary_from_log_lines(spark, small, str(tmp_path / "b")).collect())


def _line(i, job, status, at):
    """A made-up log line."""
    text = json.dumps({"job_id": job, "job_status": status, "timestamp_ms": at})
    return i, "f", datetime(2026, 3, 1), text
