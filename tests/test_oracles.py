"""Every query that has DuckDB SQL gives the same rows as that SQL at sf0.01."""

import pytest

from cairn.plans import joblog, records, sessions, transfer
from cairn.plans.sql import oracle_queries

from tests.helpers import assert_same, duck

JOBS = {
    **{n: getattr(joblog, n) for n in [
        "parse_job_log", "split_job_log", "workflow_status_events", "job_status_events", "job_create_events",
        "latest_job_status", "latest_workflow_status", "malformed_log_lines", "dedupe_log_lines",
        "late_log_lines", "job_status_history", "job_summary", "job_summary_from_log_lines",
        "job_summary_null_orphans", "job_summary_upsert", "jobs_without_create", "create_only_jobs",
        "terminal_status_counts", "summary_by_project", "daily_job_status", "approx_heavy_jobs",
        "job_status_durations", "step_kind_outcomes", "worker_demand_by_hour", "failed_job_log_tails", "job_summary_history"]},
    **{n: getattr(records, n) for n in ["widen_union", "mixed_type_counts", "sum_by_record", "duplicate_messages",
                                        "records_from_json", "records_to_json", "avro_round_trip"]},
    **{n: getattr(sessions, n) for n in [
        "build_session", "sliding_sessions", "tumbling_sessions", "entries_by_session", "sessions_without_marker",
        "session_count_per_window", "daily_active_sessions", "window_assignment", "window_points",
        "window_report", "tumbling_window_points", "gapped_window_points", "window_point_counts",
        "session_status_flow", "peak_open_sessions"]},
    **{n: getattr(transfer, n) for n in ["file_listing", "transfer_manifest", "transfer_clashes",
                                         "transfer_retry", "transfer_report", "transfer_listing_changes"]},
}

SQL = oracle_queries()


def test_every_oracle_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle(spark, sf001, name):
    cols, rows = duck(sf001, SQL[name])
    assert_same(JOBS[name](spark, sf001), cols, rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle_on_odd_rows(spark, odd, name):
    cols, rows = duck(odd, SQL[name])
    assert_same(JOBS[name](spark, odd), cols, rows)
