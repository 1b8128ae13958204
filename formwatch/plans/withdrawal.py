"""Take the trades of faulty source files back out of silver and of everything built on it.

Below one root folder lie ``silver/trades`` (with their source_file, by filing month), its two
dimensions, ``gold/insider_sentiment`` (by filing month), ``audit/withdrawn_files`` and
``audit/repairs``.  A withdrawal reads and writes only the filing months that the files have
trades in.  Withdrawn files are noted first, so that no later load brings them back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.operators import dimensions, history, views
from formwatch.params import RunParams
from formwatch.plans.refresh import read_if_present
from formwatch.session import checkpoint_root
from formwatch.sources import sinks
from formwatch.sources.schemas import REPAIR_LOG_SCHEMA, TRADE_COLUMNS
from formwatch.sources.silver import silver_trades

MONTH = "filing_month"
UNDATED = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a month
COMPANY_DAY = ["company_name", "filing_date"]


def _by_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("filing_date", "'m'yyyyMM"))


def _replace_all(df: DataFrame, path: str) -> None:
    df.hint("rebalance", MONTH).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(MONTH).parquet(path)


def _replace_months(df: DataFrame, path: str, months: set[str | None]) -> None:
    """Put ``df`` in the place of the given months' rows; a month that it has no rows of is left empty."""
    filled = {r[0] for r in df.select(MONTH).distinct().collect()}
    if filled:
        sinks.replace_partitions(df.hint("rebalance", MONTH), path, MONTH)
    for month in months - filled:
        df.drop(MONTH).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{MONTH}={month or UNDATED}")


def _write_dimensions(trades: DataFrame, root: str) -> None:
    sinks.write_overwrite(dimensions.dim_companies(trades), f"{root}/silver/dim_companies")
    sinks.write_overwrite(dimensions.dim_insiders(trades), f"{root}/silver/dim_insiders")


def load_trades(raw: DataFrame, root: str, params: RunParams) -> None:
    """Build silver trades, its dimensions and the sentiment table from all raw rows but those of withdrawn files."""
    spark = raw.sparkSession
    withdrawn = read_if_present(spark, f"{root}/audit/withdrawn_files", "source_file string")
    _replace_all(_by_month(silver_trades(raw.join(withdrawn, "source_file", "left_anti"), keep=("source_file",))), f"{root}/silver/trades")
    trades = spark.read.parquet(f"{root}/silver/trades")
    _write_dimensions(trades, root)
    _replace_all(_by_month(views.insider_sentiment(views.scope(trades, params))), f"{root}/gold/insider_sentiment")


def withdraw_files(files: DataFrame, root: str, params: RunParams) -> DataFrame:
    """Withdraw all trades of the given source files; return the company-days whose sentiment lost trades,
    as they were and as they are now."""
    spark, started = files.sparkSession, datetime.now(timezone.utc)
    checkpoint_root(spark)
    noted = read_if_present(spark, f"{root}/audit/withdrawn_files", "source_file string")
    files = files.select("source_file").distinct().checkpoint()
    files.join(noted, "source_file", "left_anti").checkpoint().write.mode("append").parquet(f"{root}/audit/withdrawn_files")
    # The size of a stored list is known, so the trades are only shuffled by file if the list is too long to be sent to them.
    noted = spark.read.schema("source_file string").parquet(f"{root}/audit/withdrawn_files")
    listed = noted.join(files, "source_file", "left_semi").checkpoint()

    trades = spark.read.parquet(f"{root}/silver/trades")
    faulty = trades.join(listed, "source_file", "left_semi")
    counts = {r[MONTH]: r["count"] for r in faulty.groupBy(MONTH).count().collect()}
    touched = F.col(MONTH).isin([m for m in counts if m]) | (F.col(MONTH).isNull() if None in counts else F.lit(False))

    # All is worked out before the tables that it is read from are replaced.
    kept = trades.where(touched).join(listed, "source_file", "left_anti").select(*TRADE_COLUMNS, "source_file", MONTH).checkpoint()
    now = _by_month(views.insider_sentiment(views.scope(kept, params))).checkpoint()
    lost = views.scope(faulty.where(touched), params).select(*COMPANY_DAY).distinct()
    before = spark.read.parquet(f"{root}/gold/insider_sentiment").where(touched).join(lost, COMPANY_DAY, "left_semi")
    changes = (before.select(*COMPANY_DAY, F.col("total_transactions").alias("previous_total"), F.col("sentiment").alias("previous_sentiment"))
               .join(now.select(*COMPANY_DAY, "total_transactions", "sentiment"), COMPANY_DAY, "left")
               .withColumn("total_transactions", F.coalesce("total_transactions", F.lit(0).cast("bigint"))).checkpoint())
    if counts:
        _replace_months(kept, f"{root}/silver/trades", set(counts))
        _replace_months(now, f"{root}/gold/insider_sentiment", set(counts))
        _write_dimensions(spark.read.parquet(f"{root}/silver/trades"), root)
        repair = (started.strftime("%Y%m%d_%H%M%S") + "_withdrawal", "silver", "withdraw_files", sum(counts.values()), started,
                  datetime.now(timezone.utc), f"{files.count()} source files")
        history.repair_records(spark.createDataFrame([repair], REPAIR_LOG_SCHEMA)).write.mode("append").parquet(f"{root}/audit/repairs")
    return changes
