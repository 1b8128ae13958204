"""Run history derived from an append-only task event log.

Task lifecycle events (RUNNING, SUCCESS, FAILED, SKIPPED) are folded into the current
state of each task attempt instead of being updated in place.  The fold uses only
order-insensitive aggregates (min, max, max_by on (event_time, seq)), so late events,
arrival order and redelivered copies of an event do not change the result, and the
same fold can run incrementally over a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUNNING, SUCCESS, FAILED, SKIPPED = "RUNNING", "SUCCESS", "FAILED", "SKIPPED"
FINAL_STATES = [SUCCESS, FAILED, SKIPPED]
DEFAULT_CRITICAL = ("silver", "gold")

ATTEMPT_KEY = ["run_id", "task_name", "attempt"]
LATEST_FIELDS = ["status", "task_type", "execution_order", "rows_processed", "rows_inserted",
                 "rows_updated", "error_type", "error_message"]

TASK_STATE_COLUMNS = ["run_id", "task_name", "attempt", "task_type", "execution_order", "status",
                      "start_time", "end_time", "duration_seconds", "rows_processed",
                      "rows_inserted", "rows_updated", "error_type", "error_message"]


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated; NULL if either is NULL."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(1_000_000).cast("bigint"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, truncated."""
    return F.call_function("div", F.unix_micros(ts), F.lit(1_000_000).cast("bigint"))


def fold_attempt_events(events: DataFrame) -> DataFrame:
    """Partial state per attempt: first and last event time and the fields of the
    latest event by (event_time, seq).  Duplicated events leave it unchanged."""
    latest = F.max_by(F.struct(*LATEST_FIELDS, "event_time"), F.struct("event_time", "seq"))
    return events.groupBy(*ATTEMPT_KEY).agg(F.min("event_time").alias("start_time"), latest.alias("latest"))


def finish_attempt_state(folded: DataFrame) -> DataFrame:
    """Turn folded attempt state into task-state rows."""
    status = F.col("latest.status")
    end_time = F.when(status.isin(*FINAL_STATES), F.col("latest.event_time"))
    return folded.select(
        "run_id", "task_name", "attempt", F.col("latest.task_type").alias("task_type"),
        F.col("latest.execution_order").alias("execution_order"), status.alias("status"),
        "start_time", end_time.alias("end_time"),
        F.when(status == SKIPPED, F.lit(0).cast("bigint"))
        .otherwise(whole_seconds_between(F.col("start_time"), end_time)).alias("duration_seconds"),
        *[F.col(f"latest.{c}").alias(c) for c in
          ["rows_processed", "rows_inserted", "rows_updated", "error_type", "error_message"]],
    )


def task_run_states(events: DataFrame) -> DataFrame:
    """Current state of every (run, task, attempt)."""
    return finish_attempt_state(fold_attempt_events(events))


def current_runs(runs: DataFrame) -> DataFrame:
    """The latest row of each run in the run table."""
    return runs.groupBy("run_id").agg(F.max_by(F.struct(*runs.columns), "updated_at").alias("r")).select("r.*")


def run_summary(states: DataFrame, runs: DataFrame, critical=DEFAULT_CRITICAL) -> DataFrame:
    """Per run of ``runs``: task outcome counts from each task's highest attempt,
    RUNNING / FAILED / SUCCESS status, end time, duration and the failed task list."""
    per_task = states.groupBy("run_id", "task_name").agg(
        F.max_by(F.struct("status", "end_time"), F.col("attempt")).alias("last"))
    status = F.col("last.status")
    per_run = per_task.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_tasks"),
        F.count_if(status == SUCCESS).cast("int").alias("successful_tasks"),
        F.count_if(status == FAILED).cast("int").alias("failed_tasks"),
        F.count_if(status == SKIPPED).cast("int").alias("skipped_tasks"),
        F.count_if(status == RUNNING).cast("int").alias("running_tasks"),
        F.count_if((status == FAILED) & F.col("task_name").isin(*critical)).alias("_critical_failed"),
        F.max("last.end_time").alias("_last_end"),
        F.array_join(F.array_sort(F.collect_set(F.when(status == FAILED, F.col("task_name")))), ",")
        .alias("failed_task_list"),
    )
    joined = runs.select("run_id", "environment", "run_mode", "start_time").join(per_run, "run_id", "left")
    counts = ["total_tasks", "successful_tasks", "failed_tasks", "skipped_tasks", "running_tasks"]
    running = F.coalesce(F.col("running_tasks"), F.lit(0))
    no_events = F.col("total_tasks").isNull()
    end_time = F.when(~no_events & (running == 0), F.col("_last_end"))
    out_status = (F.when(no_events | (running > 0), F.lit(RUNNING))
                  .when(F.col("_critical_failed") > 0, F.lit(FAILED))
                  .otherwise(F.lit(SUCCESS)))
    return joined.select(
        "run_id", "environment", "run_mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in counts],
        out_status.alias("status"), "start_time", end_time.alias("end_time"),
        whole_seconds_between(F.col("start_time"), end_time).alias("duration_seconds"),
        F.coalesce(F.col("failed_task_list"), F.lit("")).alias("failed_task_list"),
    )


def error_records(events: DataFrame) -> DataFrame:
    """One error-log record per failed attempt event; redelivered copies count once."""
    failed = events.where(F.col("status") == FAILED).dropDuplicates(["seq"])
    error_id = F.concat_ws("_", "run_id", "task_name", epoch_seconds(F.col("event_time")).cast("string"))
    return failed.select(
        error_id.alias("error_id"), "run_id", "task_name", "attempt", "error_type", "error_message",
        F.col("stack_trace").alias("full_traceback"), F.lit("ERROR").alias("severity"),
        F.lit(False).alias("is_resolved"), F.col("event_time").alias("created_at"))


def failed_tasks(states: DataFrame, run_id: str | None = None) -> DataFrame:
    rows = states.where(F.col("status") == FAILED)
    if run_id is not None:
        rows = rows.where(F.col("run_id") == run_id)
    return rows.select("run_id", "task_name", "attempt", "error_type", "error_message")


def repairable_tasks(states: DataFrame) -> DataFrame:
    """(run, task) pairs with at least one failed attempt, and the last attempt's status."""
    g = states.groupBy("run_id", "task_name").agg(
        F.count_if(F.col("status") == FAILED).alias("failed_attempts"),
        F.max_by("status", "attempt").alias("last_status"))
    return g.where(F.col("failed_attempts") > 0)


def repair_records(repairs: DataFrame) -> DataFrame:
    """Repair-history rows with a readable id and COMPLETED / PENDING status."""
    repair_id = F.concat(F.col("original_run_id"), F.lit("_repair_"),
                         epoch_seconds(F.col("attempted_at")).cast("string"))
    return repairs.select(
        repair_id.alias("repair_id"), "original_run_id", "original_task_name", "repair_type",
        F.when(F.col("completed_at").isNotNull(), F.lit("COMPLETED")).otherwise(F.lit("PENDING"))
        .alias("repair_status"),
        "rows_reprocessed", "attempted_at", "completed_at", "notes",
        F.col("attempted_at").alias("created_at"))


RECENT_RUN_COLUMNS = ["run_id", "environment", "start_time", "status", "total_tasks",
                      "successful_tasks", "failed_tasks", "skipped_tasks"]


def recent_runs(summary: DataFrame, k: int = 5, run_id: str | None = None) -> DataFrame:
    if run_id is not None:
        return summary.where(F.col("run_id") == run_id).select(*RECENT_RUN_COLUMNS)
    top = summary.orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").desc()).limit(k)
    return top.select(*RECENT_RUN_COLUMNS)


def latest_run(runs: DataFrame) -> DataFrame:
    """The run with the latest start time (ties: greater run_id), as a one-row frame."""
    return runs.orderBy(F.col("start_time").desc_nulls_last(), F.col("run_id").desc()).limit(1).select("run_id")


def run_task_timeline(states: DataFrame, runs: DataFrame | None = None, run_id: str | None = None) -> DataFrame:
    """One run's attempts in start order.  Without ``run_id`` the latest run of ``runs``
    is picked inside the plan (a one-row semi join), not on the driver."""
    if run_id is not None:
        rows = states.where(F.col("run_id") == run_id)
    else:
        rows = states.join(F.broadcast(latest_run(runs)), "run_id", "left_semi")
    w = Window.partitionBy("run_id").orderBy("start_time", "execution_order", "attempt")
    return rows.select(
        F.row_number().over(w).alias("step"), "task_name", "attempt", "execution_order", "status",
        "start_time", "end_time", "duration_seconds")


def quality_history_rows(results: DataFrame, run_id: str, execution_date, now) -> DataFrame:
    """Check results stamped for the history table; messages cut to 200 characters."""
    return results.select(
        F.lit(run_id).alias("run_id"), "table_name", "check_name",
        F.lit(None).cast("string").alias("check_type"),
        F.col("expected").alias("expected_value"), F.col("actual").alias("actual_value"),
        "status", F.substring("message", 1, 200).alias("message"),
        F.lit(execution_date).cast("date").alias("execution_date"),
        F.lit(now).cast("timestamp").alias("created_at"))


def retention_prune(history: DataFrame, as_of, days: int = 90, col: str = "execution_date") -> DataFrame:
    """Rows dated within ``days`` of ``as_of``; older or undated rows drop."""
    return history.where(F.col(col) >= F.date_sub(F.lit(as_of).cast("date"), days))
