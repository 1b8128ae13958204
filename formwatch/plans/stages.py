"""Pipeline stages: silver load, gold refresh, quality checks and layout.

A stage takes DataFrames and a folder, writes its tables under that folder and returns
what it wrote, read back from storage.  Row counts that a stage reports for logging are
taken with ``DataFrame.observe`` during the write, not by a second pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formwatch.operators import dimensions, layout, quality, views
from formwatch.params import RunParams
from formwatch.sources import sinks
from formwatch.sources.schemas import TRADE_COLUMNS
from formwatch.sources.silver import silver_holdings, silver_trades, warn_on_null_keys

log = logging.getLogger(__name__)

TRADES, HOLDINGS = "trades", "holdings"
COMPANIES, INSIDERS, INSIDER_COMPANIES, INSTITUTIONS = "companies", "insiders", "insider_companies", "institutions"


def _write_observed(df: DataFrame, path: str, name: str, **metrics) -> dict:
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in metrics.items()])
    sinks.write_overwrite(observed, path)
    return obs.get


def load_insider_silver(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, str]:
    """Raw insider rows -> silver trades, the companies dimension (distinct cik, name)
    and the insiders dimension (distinct names).  A NULL cik in silver only warns."""
    paths = {TRADES: f"{root}/silver/trades", COMPANIES: f"{root}/silver/dim_companies",
             INSIDERS: f"{root}/silver/dim_insiders"}
    metrics = _write_observed(silver_trades(raw), paths[TRADES], "silver_trades",
                              null_cik=F.count_if(F.col("cik").isNull()))
    warn_on_null_keys(metrics.get("null_cik", 0), "silver trades")
    trades = spark.read.parquet(paths[TRADES])
    sinks.write_overwrite(dimensions.dim_companies(trades), paths[COMPANIES])
    sinks.write_overwrite(dimensions.dim_insiders(trades), paths[INSIDERS])
    return paths


def load_holdings_silver(spark: SparkSession, raw: DataFrame, root: str) -> dict[str, str]:
    """Raw holding reports -> silver holdings and the institutions dimension."""
    paths = {HOLDINGS: f"{root}/silver/holdings", INSTITUTIONS: f"{root}/silver/dim_institutions"}
    sinks.write_overwrite(silver_holdings(raw), paths[HOLDINGS])
    holdings = spark.read.parquet(paths[HOLDINGS])
    sinks.write_overwrite(dimensions.dim_institutions(holdings), paths[INSTITUTIONS])
    return paths


def publish_gold_views(spark: SparkSession, trades: DataFrame, params: RunParams) -> dict[str, DataFrame]:
    """Define the eight gold views over the scope and publish them as temporary views
    under their names.  Nothing is computed or stored here."""
    trades.limit(1).count()  # confirm silver trades is readable before defining views
    scoped = views.scope(trades, params)
    built = {
        "company_summary": views.company_summary(scoped),
        "high_activity_insiders": views.high_activity_insiders(scoped),
        "scored_transactions": views.scored_transactions(scoped),
        "insider_sentiment": views.insider_sentiment(scoped),
        "security_conviction": views.security_conviction(scoped),
        "kpi_summary": views.kpi_summary(scoped, params.as_of, params.environment),
        "trade_signals": views.trade_signals(scoped),
        "insider_positions": views.insider_positions(scoped),
    }
    for name, df in built.items():
        df.createOrReplaceTempView(name)
    return built


def gold_view_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """view_name, row_count of published views, as one plan (one count per view)."""
    frames = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(n).alias("view_name"), "row_count") for n in names]
    return quality.union_all(frames)


# Views that must be published, with their names in the check results.
CHECKED_VIEWS = {"company_summary": "gold_insider_summary_by_company", "kpi_summary": "gold_kpi_summary"}


def failed_suite(spark: SparkSession, error: str) -> DataFrame:
    """The standard checks as FAIL rows, for trades that cannot be read."""
    summary, kpis = CHECKED_VIEWS.values()
    return quality.union_all([quality.missing_table_rows(spark, table, checks, error) for table, checks in [
        (quality.TRADES_TABLE, ["table_exists", "required_columns", "row_count", "null_keys"]),
        (summary, ["table_exists", "layer_consistency"]), (kpis, ["table_exists"])]])


def quality_suite(spark: SparkSession, trades: DataFrame, gold: dict[str, DataFrame],
                  scoped: DataFrame) -> DataFrame:
    """The standard post-load checks: fact table present, its columns present, not
    empty, no rows missing both cik and price, two gold views present, and the company
    keys of the summary view consistent with its scope.  A check that cannot run is a
    FAIL row; a failed check does not fail the stage."""
    table = quality.TRADES_TABLE
    fact = quality.run_checks(trades, table, [
        quality.TableExists(), quality.RequiredColumns(columns=TRADE_COLUMNS),
        quality.RowCount(min_rows=1),
        quality.NullKeys(columns=["cik", "price_per_share"], how="all", name="null_keys"),
    ])
    exists = [quality.check_catalog_table_exists(spark, view, label) for view, label in CHECKED_VIEWS.items()]
    consistency = quality.layer_consistency(scoped, gold["company_summary"], "company_name", "scope")
    layer_row = consistency.select(
        F.lit("gold_insider_summary_by_company").alias("table_name"),
        F.lit("layer_consistency").alias("check_name"), "status",
        F.lit("source_keys = derived_keys and orphans = 0").alias("expected"),
        F.concat(F.lit("source_keys="), F.col("source_keys").cast("string"), F.lit(", derived_keys="),
                 F.col("derived_keys").cast("string"), F.lit(", orphans="),
                 F.col("orphans").cast("string")).alias("actual"),
        F.concat(F.lit("Check 'layer_consistency' "), F.lower("status")).alias("message"),
        F.lit(quality.ERROR).alias("severity"))
    return quality.union_all([fact, *exists, layer_row])


TABLE_KEYS = {
    TRADES: ["company_name", "filing_date"],
    HOLDINGS: ["company_name", "filing_date"],
    COMPANIES: ["company_name"],
    INSIDERS: ["insider_name"],
    INSTITUTIONS: ["cik"],
}


def optimize_tables(spark: SparkSession, tables: dict[str, str], root: str,
                    keys: dict[str, list[str]] = TABLE_KEYS,
                    target_bytes: int = layout.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact and cluster each table into a new location, then collect statistics.

    The statistics collected on each table before the rewrite give its size, which
    sets the number of output files (about ``target_bytes`` each).  Returns
    table_name, row_count (after the rewrite, from the collected statistics),
    files_before, files_after and the new location."""
    rows = []
    for name, path in tables.items():
        before = layout.table_statistics(spark, path, name, scan=False)
        files = layout.files_for(before["size_bytes"], target_bytes)
        target = f"{root}/optimized/{name}"
        layout.rewrite_clustered(spark.read.parquet(path), target, keys[name], files)
        after = layout.table_statistics(spark, target, name)
        rows.append((name, after["row_count"], layout.file_count(spark, path),
                     layout.file_count(spark, target), target))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, files_before int, "
                                       "files_after int, location string")
