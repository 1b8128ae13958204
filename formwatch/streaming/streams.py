"""Structured Streaming jobs over arriving raw files and task events.

Every stream keeps its progress in a checkpoint folder: which files were committed and,
for stateful streams, the aggregation state.  A stream stopped at any point and started
again with the same checkpoint resumes where it stopped: a committed file is never read
again and no committed row is written twice.  ``trigger(availableNow=True)`` processes
everything that has arrived and then stops, which suits scheduled runs; the same
queries run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formwatch.operators import history, views
from formwatch.params import RunParams
from formwatch.session import checkpoint_root
from formwatch.sources import sinks
from formwatch.sources.silver import silver_trades


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files as they appear under ``path``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def table_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stream of a Parquet table, be it one file or a folder of part files.

    A stream source takes a folder or a pattern; the pattern matches this path alone."""
    return file_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_trades(raw_stream: DataFrame, silver_path: str, checkpoint: str,
                  available_now: bool = True):
    """Append cleaned silver trades for every newly arrived raw insider row."""
    cleaned = silver_trades(raw_stream)
    writer = (cleaned.writeStream.format("parquet").option("path", silver_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def stream_trade_signals(raw_stream: DataFrame, params: RunParams, sink_path: str, checkpoint: str,
                         available_now: bool = True):
    """Append a trade signal for every arriving raw row that falls in scope."""
    signals = views.trade_signals(views.scope(silver_trades(raw_stream), params))
    writer = (signals.writeStream.format("parquet").option("path", sink_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def _merge_changed_partitions(table_path: str, keys: list[str], partition_of):
    """foreachBatch sink for update-mode aggregations.

    The batch holds the new full values of the groups that changed.  ``partition_of``
    adds the table's partition columns (a function of the keys, so a group never moves).
    Only the partitions the changed groups fall in are rewritten: their unchanged rows
    are kept and the changed rows replace their old versions.  The replacement is
    checkpointed before the write so the write never reads the folder it overwrites.
    Replaying a batch writes the same rows again, so a retried batch changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        changed = partition_of(batch).checkpoint()
        parts = [c for c in changed.columns if c not in batch.columns]
        touched = changed.select(*parts).distinct().collect()
        if not touched:
            return
        replacement = changed
        if _exists(spark, table_path):
            cond = None
            for row in touched:
                c = None
                for p in parts:
                    e = F.col(p).eqNullSafe(F.lit(row[p]))
                    c = e if c is None else c & e
                cond = c if cond is None else cond | c
            old = spark.read.parquet(table_path).where(cond)
            kept = old.join(changed.select(*keys), keys, "left_anti")
            replacement = kept.unionByName(changed).checkpoint()
        (replacement.hint("rebalance", *parts).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(table_path))
    return merge


def _merge_changed_months(table_path: str, keys: list[str], date_col: str):
    """Changed-partition merge for a table partitioned by year and month of ``date_col``."""
    return _merge_changed_partitions(table_path, keys,
                                     lambda df: sinks.with_calendar_columns(df, date_col, "month"))


STATE_BUCKETS = 16


def _merge_changed_buckets(table_path: str, keys: list[str], bucket_key: str, buckets: int = STATE_BUCKETS):
    """Changed-partition merge for a table partitioned by a hash bucket of ``bucket_key``."""
    return _merge_changed_partitions(
        table_path, keys,
        lambda df: df.withColumn("bucket", F.pmod(F.xxhash64(F.col(bucket_key)), F.lit(buckets)).cast("int")))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:  # no table written yet
        return False


def stream_daily_sentiment(raw_stream: DataFrame, params: RunParams, table_path: str, checkpoint: str,
                           available_now: bool = True):
    """Keep per-company daily sentiment current.  No watermark: a row for an old day,
    however late, updates that day's counts.  The state holds one small row per
    company-day in scope, spread over the state-store partitions; each micro-batch
    emits only the company-days it changed, and the published table (partitioned by
    filing year and month) is rewritten only in the months they fall in."""
    scoped = views.scope(silver_trades(raw_stream), params)
    result = views.insider_sentiment(scoped)
    writer = (result.writeStream.outputMode("update")
              .foreachBatch(_merge_changed_months(table_path, ["company_name", "filing_date"], "filing_date"))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_month_partitioned(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a table kept by ``_merge_changed_months``; an empty frame
    of ``schema``, if given, before its first batch."""
    if schema is not None and not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_path).drop("year", "month")


def stream_task_states(events: DataFrame, table_path: str, checkpoint: str, available_now: bool = True):
    """Fold the live task event feed into the state of every task attempt.

    Redelivered events are dropped by seq (kept in state, so copies in later batches are
    caught too); late events fold in because the fold only uses order-insensitive
    aggregates over (event_time, seq).  Each micro-batch emits the attempts it changed;
    the published table, partitioned by a hash bucket of run_id, is rewritten only in
    the buckets of those runs."""
    unique = events.dropDuplicates(["seq"])
    states = history.task_run_states(unique)
    writer = (states.writeStream.outputMode("update")
              .foreachBatch(_merge_changed_buckets(table_path, history.ATTEMPT_KEY, "run_id"))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_bucketed(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a table kept by ``_merge_changed_buckets``; an empty frame
    of ``schema``, if given, before its first batch."""
    if schema is not None and not _exists(spark, table_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_path).drop("bucket")
