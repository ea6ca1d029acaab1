"""Job-log analytics over typed job log messages.

A message (see ``cairn.schemas.JOB_LOG_MESSAGE``) counts only with a job id.
It is a *create* message when it carries a create request (even an empty
one), a *job-status event* when it has a timestamp and a job status, and a
*workflow event* when it has a timestamp and a workflow status. One message
can be all three. Status text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.keyed import latest, latest_by_key, with_next
from cairn.schemas import STATUS
from cairn.functions.time import DAY_MS, HOUR_MS, elapsed, floor_to, on_calendar


def is_create() -> Column:
    return F.col("create_workflow_job_request").isNotNull()


def is_job_event() -> Column:
    return F.col("timestamp_ms").isNotNull() & F.col("job_status").isNotNull()


def is_workflow_event() -> Column:
    return F.col("timestamp_ms").isNotNull() & F.col("workflow_status").isNotNull()


def _keyed(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("job_id").isNotNull())


def workflow_status_events(messages: DataFrame) -> DataFrame:
    """(job_id, timestamp_ms, status) for every message with a workflow status."""
    return (_keyed(messages).where(is_workflow_event())
            .select("job_id", "timestamp_ms", F.col("workflow_status").alias("status")))


def job_status_events(messages: DataFrame) -> DataFrame:
    """(job_id, timestamp_ms, status) for every message with a job status."""
    return (_keyed(messages).where(is_job_event())
            .select("job_id", "timestamp_ms", F.col("job_status").alias("status")))


def job_create_events(messages: DataFrame) -> DataFrame:
    """(job_id, project_id) for every create message; no timestamp needed."""
    return _keyed(messages).where(is_create()).select("job_id", "project_id")


def split_job_log(messages: DataFrame) -> DataFrame:
    """Route each message to each of the outputs it qualifies for, in one pass.

    Output rows are tagged ``workflow``, ``job`` or ``create``; a message can
    give zero to three rows. Only ``create`` rows carry the project; only the
    two status outputs carry a timestamp and status.
    """
    null_s = F.lit(None).cast("string")
    null_l = F.lit(None).cast("long")

    def tagged(cond: Column, tag: str, project: Column, ts: Column, status: Column) -> Column:
        return F.when(cond, F.struct(F.lit(tag).alias("output"), project.alias("project_id"),
                                     ts.alias("timestamp_ms"), status.alias("status")))

    routes = F.array_compact(F.array(
        tagged(is_workflow_event(), "workflow", null_s, F.col("timestamp_ms"), F.col("workflow_status")),
        tagged(is_job_event(), "job", null_s, F.col("timestamp_ms"), F.col("job_status")),
        tagged(is_create(), "create", F.col("project_id"), null_l, null_s),
    ))
    return (_keyed(messages).select("job_id", F.explode(routes).alias("r"))
            .select("r.output", "job_id", "r.project_id", "r.timestamp_ms", "r.status"))


def latest_job_status(messages: DataFrame) -> DataFrame:
    """Per job, the job status with the greatest timestamp (ties: greatest status)."""
    return latest_by_key(job_status_events(messages))


def latest_workflow_status(messages: DataFrame) -> DataFrame:
    """Per job, the workflow status with the greatest timestamp (ties: greatest status)."""
    return latest_by_key(workflow_status_events(messages))


def summary_aggregates() -> list[Column]:
    return [
        F.min(F.when(is_create(), F.col("project_id"))).alias("project_id"),
        F.max(F.when(is_job_event(), F.struct(F.col("timestamp_ms"), F.col("job_status").alias("status"))))
        .alias("job_status"),
        F.max(F.when(is_workflow_event(), F.struct(F.col("timestamp_ms"),
                                                   F.col("workflow_status").alias("status"))))
        .alias("workflow_status"),
        F.max(is_create().cast("int")).alias("_has_create"),
    ]


def summary_state(messages: DataFrame) -> DataFrame:
    """Per job: least create project, latest job and workflow status, and whether a
    create message was seen. One shuffle on job_id, partially aggregated map-side.

    Every aggregate is a min/max, so states of disjoint message sets merge with
    the same aggregates (see ``merge_summary_states``).
    """
    relevant = _keyed(messages).where(is_create() | is_job_event() | is_workflow_event())
    return relevant.groupBy("job_id").agg(*summary_aggregates())


def merge_summary_states(states: DataFrame) -> DataFrame:
    """Combine summary states of the same jobs taken over different message sets."""
    return states.groupBy("job_id").agg(
        F.min("project_id").alias("project_id"),
        F.max("job_status").alias("job_status"),
        F.max("workflow_status").alias("workflow_status"),
        F.max("_has_create").alias("_has_create"),
    )


def finish_summary(state: DataFrame, null_orphan_ids: bool = False) -> DataFrame:
    """Summary rows in the record's column order."""
    job_id = F.col("job_id")
    if null_orphan_ids:
        job_id = F.when(F.col("_has_create") == 1, job_id)
    return state.select(
        "project_id", job_id.alias("job_id"), F.lit(None).cast("string").alias("job_name"),
        F.col("job_status").cast(STATUS).alias("job_status"),
        F.col("workflow_status").cast(STATUS).alias("workflow_status"))


def job_summary(messages: DataFrame, null_orphan_ids: bool = False) -> DataFrame:
    """Latest state of every job: project, latest job status, latest workflow status.

    One row per job id with a create message or a timestamped status. The three
    per-kind reductions and their co-group are a single aggregate over the
    filtered messages, so the plan has one exchange and no join. A job without a
    create message keeps its id unless ``null_orphan_ids`` asks for the original
    form, where such rows have a null job id.
    """
    return finish_summary(summary_state(messages), null_orphan_ids)


def jobs_without_create(messages: DataFrame) -> DataFrame:
    """Jobs with status events but no create message, with their latest statuses."""
    st = summary_state(messages)
    return (st.where((F.col("_has_create") == 0)
                     & (F.col("job_status").isNotNull() | F.col("workflow_status").isNotNull()))
            .select("job_id", F.col("job_status").cast(STATUS).alias("job_status"),
                    F.col("workflow_status").cast(STATUS).alias("workflow_status")))


def create_only_jobs(messages: DataFrame) -> DataFrame:
    """Jobs created but never reporting a timestamped status of either kind."""
    relevant = _keyed(messages).where(is_create() | is_job_event() | is_workflow_event())
    per_job = relevant.groupBy("job_id").agg(
        F.min(F.when(is_create(), F.col("project_id"))).alias("project_id"),
        F.count(F.when(is_create(), 1)).alias("create_messages"),
        F.max((is_job_event() | is_workflow_event()).cast("int")).alias("_events"),
    )
    return (per_job.where((F.col("create_messages") > 0) & (F.col("_events") == 0))
            .select("job_id", "project_id", "create_messages"))


def daily_job_status(messages: DataFrame) -> DataFrame:
    """Per job and UTC day with job-status events: the day's latest status and event count."""
    ev = job_status_events(messages).withColumn("day_start_ms", floor_to(F.col("timestamp_ms"), DAY_MS))
    return (ev.where(F.col("day_start_ms").isNotNull()).groupBy("job_id", "day_start_ms")
            .agg(latest("timestamp_ms", "status").alias("_l"), F.count(F.lit(1)).alias("events"))
            .select("job_id", "day_start_ms", F.col("_l.timestamp_ms").alias("timestamp_ms"),
                    F.col("_l.status").alias("status"), "events"))


def job_status_history(messages: DataFrame) -> DataFrame:
    """Per job, all its job-status events as a sorted list of (timestamp_ms, status).

    The list is the output, so a job's whole history lands in one row.
    """
    ev = job_status_events(messages)
    return (ev.groupBy("job_id")
            .agg(F.sort_array(F.collect_list(F.struct("timestamp_ms", "status"))).alias("history"))
            .select("job_id", "history", F.size("history").cast("long").alias("events")))


def terminal_status_counts(summary: DataFrame) -> DataFrame:
    """Number of jobs standing at each latest job status (null for none)."""
    return (summary.groupBy(F.col("job_status.status").alias("status"))
            .agg(F.count(F.lit(1)).alias("jobs")))


def summary_by_project(summary: DataFrame) -> DataFrame:
    """Per project (null included): jobs, and jobs with a workflow or job status."""
    return summary.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("workflow_status").alias("with_workflow_status"),
        F.count("job_status").alias("with_job_status"),
    )


def job_status_durations(messages: DataFrame) -> DataFrame:
    """Per job and status, the time spent in it, and since when the current one has lasted.

    An event lasts until the job's next one. ``open_since_ms`` is set for the
    status of the job's last event only: the start of its unbroken run. A time that
    64 bits can't hold is the greatest that they can.
    """
    events = with_next(job_status_events(messages), "job_id", "timestamp_ms", "status")
    next_ms = F.col("next.timestamp_ms")
    total = F.sum(elapsed(F.col("timestamp_ms"), next_ms).cast("decimal(20,0)"))
    greatest = F.lit((1 << 63) - 1)
    spent = events.groupBy("job_id", "status").agg(
        F.coalesce(F.when(total > greatest, greatest).otherwise(total).cast("long"), F.lit(0)).alias("duration_ms"),
        F.min("timestamp_ms").alias("_first"),
        F.max(F.struct(F.col("timestamp_ms").alias("at"), F.col("status"), next_ms.alias("next"))).alias("_last"))
    # The current run began right after the last event that had another status.
    by_last = Window.partitionBy("job_id").orderBy(F.desc("_last"))
    return (spent.withColumn("_rank", F.row_number().over(by_last))
            .withColumn("_run", F.coalesce(F.lead("_last").over(by_last)["next"], F.col("_first")))
            .select("job_id", "status", "duration_ms", F.when(F.col("_rank") == 1, F.col("_run")).alias("open_since_ms")))


def _request(text: Column) -> Column:
    """A create request as a variant; null unless it is one JSON object."""
    only = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    request = F.when(F.size(only) == 1, F.get(only, F.lit(0)))
    return F.when(F.schema_of_variant(request).startswith("OBJECT"), request)


def step_kind_outcomes(messages: DataFrame) -> DataFrame:
    """Jobs per kind of processing step they use and latest job status (null for none)."""
    steps = F.try_variant_get(_request(F.col("create_workflow_job_request")), "$.job.steps", "array<variant>")
    kind = F.try_variant_get("step", "$.kind", "variant")
    used = (_keyed(messages).where(is_create()).select("job_id", F.explode(steps).alias("step"))
            .where(F.schema_of_variant(kind) == "STRING")
            .select("job_id", F.try_variant_get("step", "$.kind", "string").alias("kind")).distinct())
    return (used.join(latest_job_status(messages).select("job_id", "status"), "job_id", "left")
            .groupBy("kind", "status").agg(F.count(F.lit(1)).alias("jobs")))


def worker_demand_by_hour(messages: DataFrame) -> DataFrame:
    """Per hour and machine type, the running jobs and the workers they asked for.

    A job runs from its first to its last message. It adds its workers in the
    first hour and takes them off after the last, so a long job costs two rows
    instead of one per hour; running sums over the hours give the demand. Times
    outside the years 1 to 9999 don't say when a job runs.
    """
    text = F.col("create_workflow_job_request")
    asked = F.when(_request(text).isNotNull(), F.struct("timestamp_ms", text.alias("request")))
    jobs = (_keyed(messages).groupBy("job_id")
            .agg(F.min(on_calendar(F.col("timestamp_ms"))).alias("first"),
                 F.max(on_calendar(F.col("timestamp_ms"))).alias("last"), F.max(asked).alias("asked"))
            .where(F.col("first").isNotNull() & F.col("asked").isNotNull()))
    pools = F.try_variant_get(F.try_parse_json("asked.request"), "$.job.environment.worker_pools", "array<variant>")
    per_type = (jobs.select("job_id", "first", "last", F.explode(pools).alias("pool"))
                .groupBy("job_id", "first", "last", F.try_variant_get("pool", "$.machine_type", "string").alias("machine_type"))
                .agg(F.sum(F.coalesce(F.try_variant_get("pool", "$.num_workers", "bigint"), F.lit(0))).alias("workers")))

    def change(at: Column, sign: int) -> Column:
        return F.struct(at.alias("hour"), F.lit(sign).alias("jobs"), (F.col("workers") * sign).alias("workers"))

    changes = F.array(change(floor_to(F.col("first"), HOUR_MS), 1), change(floor_to(F.col("last"), HOUR_MS) + HOUR_MS, -1))
    by_hour = (per_type.select("machine_type", F.explode(changes).alias("c"))
               .groupBy("machine_type", "c.hour").agg(F.sum("c.jobs").alias("jobs"), F.sum("c.workers").alias("workers")))
    in_order = Window.partitionBy("machine_type").orderBy("hour")  # at most one row per hour
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_hour.select("machine_type", "hour", F.lead("hour").over(in_order).alias("until"),
                           F.sum("jobs").over(so_far).alias("jobs"), F.sum("workers").over(so_far).alias("workers"))
            .where("jobs > 0")
            # A demand may last for millions of hours: first cut into stretches, so that no list of hours is long.
            .select("*", F.explode(F.sequence("hour", F.col("until") - HOUR_MS, F.lit(1000 * HOUR_MS))).alias("from"))
            .select(F.explode(F.sequence("from", F.least(F.col("from") + 999 * HOUR_MS, F.col("until") - HOUR_MS),
                                         F.lit(HOUR_MS))).alias("hour_start_ms"), "machine_type", "jobs", "workers"))


def failed_job_tails(failed: DataFrame, messages: DataFrame, count: int = 10) -> DataFrame:
    """For each row of ``failed(job_id, failed_ms)`` its job's last ``count`` log messages, oldest first.

    ``messages`` has line_id, job_id, timestamp_ms, severity and message. Every task
    ranks its own rows first and passes on a few for each job, however long its log.
    Rows that repeat a line id are one message.
    """
    latest_first = Window.partitionBy("job_id").orderBy(F.desc("timestamp_ms"), F.desc("line_id"))
    last = (messages.withColumn("_rank", F.dense_rank().over(latest_first)).where(F.col("_rank") <= count)
            .dropDuplicates(["job_id", "line_id"]))
    entry = F.struct("timestamp_ms", "line_id", "severity", "message")
    tails = last.groupBy("job_id").agg(F.sort_array(F.collect_list(entry)).alias("tail"))
    shown = F.transform(F.coalesce("tail", F.array()), lambda m: F.struct(
        m["timestamp_ms"].alias("timestamp_ms"), m["severity"].alias("severity"), m["message"].alias("message")))
    return failed.join(tails, "job_id", "left").select("job_id", "failed_ms", shown.alias("tail"))


def job_summary_history(messages: DataFrame) -> DataFrame:
    """Per job, each span of time in which its job status and its workflow status stayed the same.

    ``valid_to_ms`` is the start of the job's next span, null for the current one.
    Events are carried forward within panes of a day, and the panes' last statuses
    from one to the next, so no task has to sort all events of a hot job.
    """
    nothing = F.lit(None).cast("string")
    events = (job_status_events(messages).withColumn("workflow", nothing)
              .unionByName(workflow_status_events(messages).withColumnRenamed("status", "workflow").withColumn("status", nothing)))
    moments = (events.groupBy("job_id", "timestamp_ms").agg(F.max("status").alias("status"), F.max("workflow").alias("workflow"))
               .withColumn("_pane", F.col("timestamp_ms") - F.col("timestamp_ms") % DAY_MS))
    kinds = ("status", "workflow")
    last = lambda kind: F.max(F.when(F.col(kind).isNotNull(), F.struct("timestamp_ms", kind)))[kind]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    panes = moments.groupBy("job_id", "_pane").agg(*(last(k).alias(f"_last_{k}") for k in kinds))
    by_pane = earlier.partitionBy("job_id").orderBy("_pane")
    carried = panes.select("job_id", "_pane", *(F.last(f"_last_{k}", ignorenulls=True).over(by_pane).alias(f"_before_{k}") for k in kinds))
    in_pane = earlier.partitionBy("job_id", "_pane").orderBy("timestamp_ms")
    before = {k: F.coalesce(F.last(k, ignorenulls=True).over(in_pane), F.col(f"_before_{k}")) for k in kinds}
    states = moments.join(carried, ["job_id", "_pane"]).select(
        "job_id", "timestamp_ms", F.struct(*(before[k].alias(k) for k in kinds)).alias("_before"),
        F.struct(*(F.coalesce(F.col(k), before[k]).alias(k) for k in kinds)).alias("state"))
    spans = with_next(states.where(F.col("state") != F.col("_before")), "job_id", "timestamp_ms", "state")
    return spans.select("job_id", F.col("timestamp_ms").alias("valid_from_ms"), F.col("next.timestamp_ms").alias("valid_to_ms"),
                        F.col("state.status").alias("job_status"), F.col("state.workflow").alias("workflow_status"))
