"""Tables that last between loads and are brought up to date with new rows only.

Below one root folder lie

- ``silver/trades``: cleaned trades, one partition for each load;
- ``gold/sentiment_counts``: what each load adds to each company-day, by filing month and load;
- ``gold/insider_sentiment``: the sentiment table that readers use, by filing month;
- ``gold/sentiment_changes``: the company-days that each load added or revised;
- ``audit/load_marks``: up to which arrival time rows are loaded, one row for each load.

A load takes the rows that arrived after the last mark and writes the new mark last.  Until then
every step only replaces what the same load has written before, so a load that broke off is
simply run again."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.functions.labels import sentiment_label
from formwatch.operators import views
from formwatch.params import RunParams
from formwatch.session import checkpoint_root
from formwatch.sources.bronze import LOAD, load_name
from formwatch.sources.schemas import LOAD_MARK_SCHEMA, TRADE_COLUMNS
from formwatch.sources.silver import silver_trades
from formwatch.sources.sinks import replace_partitions

SOURCE, TARGET = "bronze.insider_filings", "silver.fact_insider_transactions"
COUNTS = ["buy_count", "sell_count", "total_transactions", "score_sum"]
CHANGES_SCHEMA = ("company_name string, filing_date date, change string, previous_total bigint, previous_sentiment string, "
                  "total_transactions bigint, sentiment string")


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)  # so the planner knows that it is empty and leaves joins with it out


def last_mark(spark: SparkSession, root: str) -> datetime | None:
    marks = read_if_present(spark, f"{root}/audit/load_marks", LOAD_MARK_SCHEMA)
    micros = marks.agg(F.max(F.unix_micros("last_processed_timestamp"))).first()[0]
    return None if micros is None else datetime.fromtimestamp(micros // 10**6, timezone.utc).replace(microsecond=micros % 10**6)


def stored_trades(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/silver/trades").select(*TRADE_COLUMNS)


def stored_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/gold/insider_sentiment").drop("filing_month")


def load_new_trades(raw: DataFrame, root: str, params: RunParams, until: datetime | None = None) -> DataFrame:
    """Load the rows that arrived after the last mark (up to ``until``) into silver trades and the
    sentiment table; return the company-days that changed.

    Only the filing months that the new rows touch are read and written again, and of those
    only counts, never trades.  All loads of one root take the same ``params``."""
    spark = raw.sparkSession
    mark = last_mark(spark, root)
    new = raw if mark is None else raw.where(F.col("ingest_time") > F.lit(mark))
    new = new if until is None else new.where(F.col("ingest_time") <= F.lit(until))
    rows, micros = new.agg(F.count("*"), F.max(F.unix_micros("ingest_time"))).first()
    if not rows:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    newest = datetime.fromtimestamp(micros // 10**6, timezone.utc).replace(microsecond=micros % 10**6)
    load = load_name(newest)

    # Rows that arrive while this runs wait for the next load.
    batch = silver_trades(new.where(F.col("ingest_time") <= F.lit(newest))).withColumn(LOAD, F.lit(load))
    replace_partitions(batch, f"{root}/silver/trades", LOAD)
    loaded = read_if_present(spark, f"{root}/silver/trades", batch.schema).where(F.col(LOAD) == load)
    added = views.sentiment_counts(views.scope(loaded, params)).withColumns(
        {"filing_month": F.date_format("filing_date", "yyyy-MM"), LOAD: F.lit(load)})
    replace_partitions(added.hint("rebalance", "filing_month"), f"{root}/gold/sentiment_counts", "filing_month", LOAD)

    counts = read_if_present(spark, f"{root}/gold/sentiment_counts", added.schema)
    months = [r[0] for r in counts.where(F.col(LOAD) == load).select("filing_month").distinct().collect()]
    earlier, here = F.col(LOAD) < load, F.col(LOAD) == load
    # Of the touched months: all counts up to this load, and what they were before it.
    both = counts.where(F.col("filing_month").isin(months) & (F.col(LOAD) <= load)).groupBy("filing_month", "company_name", "filing_date").agg(
        *(F.sum(c).alias(c) for c in COUNTS), *(F.sum(F.when(earlier, F.col(c))).alias(f"previous_{c}") for c in COUNTS[:3]),
        F.max(here).alias("touched"))
    table = views.sentiment_of_counts(both).withColumn("filing_month", F.date_format("filing_date", "yyyy-MM"))
    replace_partitions(table.hint("rebalance", "filing_month"), f"{root}/gold/insider_sentiment", "filing_month")
    known = F.col("previous_total_transactions").isNotNull()
    changes = both.where("touched").select(
        "company_name", "filing_date", F.when(known, "REVISED").otherwise("NEW").alias("change"),
        F.col("previous_total_transactions").alias("previous_total"),
        F.when(known, sentiment_label("previous_buy_count", "previous_sell_count")).alias("previous_sentiment"),
        "total_transactions", sentiment_label("buy_count", "sell_count").alias("sentiment"))
    replace_partitions(changes.withColumn(LOAD, F.lit(load)), f"{root}/gold/sentiment_changes", LOAD)

    now = datetime.now(timezone.utc)
    spark.createDataFrame([(SOURCE, TARGET, newest.date(), newest, rows, now)], LOAD_MARK_SCHEMA).write.mode("append").parquet(
        f"{root}/audit/load_marks")
    return read_if_present(spark, f"{root}/gold/sentiment_changes", f"{CHANGES_SCHEMA}, {LOAD} string").where(
        F.col(LOAD) == load).drop(LOAD)


def replace_nights(rows: DataFrame, path: str, first: date, last: date) -> DataFrame:
    """Put ``rows``, with a text metric_date from ``first`` to ``last``, in the place of those nights' rows
    in the table at ``path``; return them as stored.

    The table is kept by month.  Other nights of the first and last month are written again with the new ones."""
    spark = rows.sparkSession
    month = F.substring("metric_date", 1, 7)
    staged = rows.withColumn("month", month)
    covered = F.col("metric_date").between(first.isoformat(), last.isoformat())
    stored = read_if_present(spark, path, staged.schema)
    others = stored.where(F.col("month").isin(first.isoformat()[:7], last.isoformat()[:7]) & ~covered)
    checkpoint_root(spark)
    # Checkpointed, since the rows replace what some of them are read from.
    merged = staged.unionByName(others).checkpoint()
    replace_partitions(merged.hint("rebalance", "month"), path, "month")
    return read_if_present(spark, path, staged.schema).where(covered).select(rows.columns)
