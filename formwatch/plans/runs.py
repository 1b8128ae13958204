"""The orchestrated daily run: silver, gold, quality checks and layout, logged and repairable.

A run's tables lie below its root folder, so any session can take it up again: the task event
log says what succeeded, and the tables of finished tasks are read, not built anew."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.operators import history, views
from formwatch.params import RunParams
from formwatch.plans import stages
from formwatch.sources import sinks
from formwatch.sources.schemas import PIPELINE_RUN_SCHEMA, REPAIR_LOG_SCHEMA, TASK_EVENT_SCHEMA

log = logging.getLogger(__name__)

# Tasks in order.  When a critical one fails, the later ones are skipped.
TASKS = ("silver", "gold", "quality_checks", "optimization")
CRITICAL = history.DEFAULT_CRITICAL
TABLES = {stages.TRADES: "trades", stages.HOLDINGS: "holdings", stages.COMPANIES: "dim_companies",
          stages.INSIDERS: "dim_insiders", stages.INSTITUTIONS: "dim_institutions"}


class DailyRun:
    """One run of the daily pipeline below ``root``.

    The inputs are opened by the silver task and silver tables by the tasks that read them
    (through ``read``), so whatever can't be read is a logged failure of that task."""

    def __init__(self, spark: SparkSession, root: str, raw_trades: Callable[[], DataFrame], raw_holdings: Callable[[], DataFrame],
                 params: RunParams, run_mode: str = "incremental", read: Callable[[str], DataFrame] | None = None):
        self.spark, self.root, self.params, self.run_mode = spark, root, params, run_mode
        self.raw_trades, self.raw_holdings = raw_trades, raw_holdings
        self.read = read or spark.read.parquet
        self.started = datetime.now(timezone.utc)
        self.run_id = self.started.strftime("%Y%m%d_%H%M%S") + "_nightly"
        self.events_path, self.runs_path = f"{root}/audit/task_events", f"{root}/audit/pipeline_runs"
        self.repairs_path = f"{root}/audit/repairs"
        self.seq = 0

    def path(self, table: str) -> str:
        return f"{self.root}/silver/{TABLES[table]}"

    # Tasks; each returns the number of rows that it processed.

    def silver(self) -> int:
        stages.load_insider_silver(self.spark, self.raw_trades(), self.root)
        stages.load_holdings_silver(self.spark, self.raw_holdings(), self.root)
        return sum(self.spark.read.parquet(self.path(t)).count() for t in (stages.TRADES, stages.HOLDINGS))

    def gold(self) -> int:
        stages.publish_gold_views(self.spark, self.read(self.path(stages.TRADES)), self.params)
        return stages.gold_view_counts(self.spark, views.GOLD_VIEW_NAMES).agg(F.sum("row_count")).first()[0]

    def quality_checks(self) -> int:
        trades = self.read(self.path(stages.TRADES))
        gold = stages.publish_gold_views(self.spark, trades, self.params)  # a repair may run in a session without them
        results = stages.quality_suite(self.spark, trades, gold, views.scope(trades, self.params))
        rows = history.quality_history_rows(results, self.run_id, self.params.as_of, datetime.now(timezone.utc))
        sinks.write_append(rows, f"{self.root}/audit/check_history", ["execution_date"])
        return 0

    def optimization(self) -> int:
        stages.optimize_tables(self.spark, {t: self.path(t) for t in TABLES}, self.root)
        return 0

    # The log.

    def _log(self, task: str, attempt: int, status: str, rows: int | None = None, error: Exception | None = None) -> None:
        self.seq += 1
        event = (self.seq, self.run_id, task, "NOTEBOOK", TASKS.index(task) + 1, attempt, status, datetime.now(timezone.utc),
                 rows, rows, None, type(error).__name__ if error else None, str(error) if error else None,
                 "".join(traceback.format_exception(error)) if error else None)
        self.spark.createDataFrame([event], TASK_EVENT_SCHEMA).write.mode("append").parquet(self.events_path)

    def events(self) -> DataFrame:
        return self.spark.read.schema(TASK_EVENT_SCHEMA).parquet(self.events_path).where(F.col("run_id") == self.run_id)

    def states(self) -> DataFrame:
        return history.task_run_states(self.events())

    def summary(self) -> DataFrame:
        """Status and task counts, folded from the event log like any other run's."""
        header = self._header().select("run_id", "execution_date", "environment", "run_mode", "start_time",
                                       F.lit(None).cast("string").alias("triggered_by"), F.lit(None).cast("timestamp").alias("end_time"))
        return history.run_summary(self.states(), header)

    def _header(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(self.run_id, self.params.as_of, self.params.environment, self.run_mode, self.started)],
            "run_id string, execution_date date, environment string, run_mode string, start_time timestamp")

    def _write_run(self, row: DataFrame, **values) -> None:
        now = datetime.now(timezone.utc)
        sinks.append_declared(row, self.runs_path, PIPELINE_RUN_SCHEMA, {"created_at": self.started, "updated_at": now, **values},
                              partition_by=["execution_date"])

    def _finish(self) -> None:
        """Add the run's final status, end time and task counts to the run table."""
        now = datetime.now(timezone.utc)
        final = self.summary().select("run_id", "status", "total_tasks", "successful_tasks", "failed_tasks", "skipped_tasks",
                                      F.when(F.col("failed_tasks") > 0, F.col("failed_task_list")).alias("error_summary"))
        self._write_run(self._header().join(final, "run_id"), end_time=now, duration_seconds=int((now - self.started).total_seconds()))

    # Running and repairing.

    def _attempt(self, tasks: list[str], attempt: int) -> None:
        stopped = False
        for task in tasks:
            if stopped:
                self._log(task, attempt, history.SKIPPED)
                continue
            self._log(task, attempt, history.RUNNING)
            try:
                rows = getattr(self, task)()
            except Exception as error:  # a task's failure is an event of the run
                log.exception("task %s failed", task)
                self._log(task, attempt, history.FAILED, error=error)
                stopped = task in CRITICAL
            else:
                self._log(task, attempt, history.SUCCESS, rows=rows)

    def run(self) -> DataFrame:
        """Run all tasks once; return the run's summary."""
        self._write_run(self._header(), status=history.RUNNING)
        self._attempt(list(TASKS), 1)
        self._finish()
        return self.summary()

    def repair(self, read: Callable[[str], DataFrame] | None = None) -> DataFrame:
        """Run again the tasks whose last attempt didn't succeed, and record it in the repair history."""
        self.read = read or self.read
        last = (self.states().groupBy("task_name").agg(F.max(F.struct("attempt", "status")).alias("last"))
                .select("task_name", "last.*").collect())
        open_tasks = {r["task_name"]: r["attempt"] for r in last if r["status"] != history.SUCCESS}
        if not open_tasks:
            return self.summary()
        attempted = datetime.now(timezone.utc)
        attempt = max(open_tasks.values()) + 1
        self._attempt([t for t in TASKS if t in open_tasks], attempt)
        self._finish()
        done = {r["task_name"]: r["rows_processed"] for r in self.states().where(
            (F.col("attempt") == attempt) & (F.col("status") == history.SUCCESS)).collect()}
        now = datetime.now(timezone.utc)
        repairs = [(self.run_id, task, "rerun_task", done.get(task), attempted, now if task in done else None, f"attempt {attempt}")
                   for task in TASKS if task in open_tasks]
        records = history.repair_records(self.spark.createDataFrame(repairs, REPAIR_LOG_SCHEMA))
        records.write.mode("append").parquet(self.repairs_path)
        return self.summary()

    def attempts(self) -> DataFrame:
        """Every attempt of every task beside the run's status after it: task_name, attempt, status,
        run_status, rows_processed, error_type and stack_trace."""
        runs = (self.spark.read.schema(PIPELINE_RUN_SCHEMA).parquet(self.runs_path)
                .where((F.col("run_id") == self.run_id) & F.col("end_time").isNotNull()).select("end_time", F.col("status").alias("run_status")))
        traces = self.events().where(F.col("status") == history.FAILED).select("task_name", "attempt", "stack_trace")
        states = self.states()
        # The first final status that was written after the attempt ended is the one it led to.
        after = (states.join(F.broadcast(runs), runs["end_time"] >= F.coalesce(states["end_time"], states["start_time"]))
                 .groupBy("task_name", "attempt").agg(F.min_by("run_status", runs["end_time"]).alias("run_status")))
        return (states.join(after, ["task_name", "attempt"]).join(traces, ["task_name", "attempt"], "left")
                .select("task_name", "attempt", "status", "run_status",
                        F.when(F.col("status") == history.SUCCESS, F.col("rows_processed")).alias("rows_processed"), "error_type", "stack_trace"))
