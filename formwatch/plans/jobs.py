"""Job entry points: each takes a SparkSession and the folder holding the input tables
(``insider_filings``, ``holding_reports``, ``task_events``, ``job_runs``,
``check_results``, ``repair_log``, ``load_marks`` as Parquet) and returns a DataFrame.

Jobs that write tables write them under a fresh folder of the session's warehouse
(``formwatch.warehouse`` or ``spark.sql.warehouse.dir``) and return what they wrote,
read back.  Parameters default to ``RunParams()``; pass ``params`` to change them.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.operators import (classifier, compliance, dimensions, history, identity, incremental, positions, quality,
                                 reports, securities, views)
from formwatch.operators.kpi_history import kpi_history
from formwatch.params import RunParams
from formwatch.plans import dashboard, refresh, stages, withdrawal
from formwatch.plans.runs import DailyRun
from formwatch.session import checkpoint_root, new_run_folder
from formwatch.sources import bronze, sinks
from formwatch.sources.readers import INPUT_TABLES, read_table, table_path, table_preview as preview_rows
from formwatch.sources.schemas import (HOLDING_SCHEMA, PIPELINE_RUN_SCHEMA, RAW_INSIDER_SCHEMA,
                                       TASK_EVENT_SCHEMA, TRADE_COLUMNS, TRADE_SCHEMA)
from formwatch.sources.silver import (prune_raw_filing_date, silver_holdings, silver_trades,
                                      typed_trades)
from formwatch.sources.validation import with_reasons
from formwatch.streaming import streams

log = logging.getLogger(__name__)

DEFAULT = RunParams()

# A fixed clock for jobs that stamp rows, so reruns are reproducible.
DEFAULT_NOW = datetime(2025, 1, 1, 6, 0, 0, tzinfo=timezone.utc)


# Inputs -----------------------------------------------------------------------------------

def trades(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver trades (realigned, typed, rows without company identity dropped) read from the raw insider file."""
    return silver_trades(read_table(spark, base_dir, "insider_filings"), keep)


def trades_filed(spark: SparkSession, base_dir: str, start: date, end: date) -> DataFrame:
    """Silver trades filed from ``start`` to ``end``; the bounds reach the scan."""
    raw = prune_raw_filing_date(read_table(spark, base_dir, "insider_filings"), start, end)
    return reports.date_range_filter(silver_trades(raw), start, end)


def holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver holdings (filing date parsed, every raw row kept) read from the raw holding reports."""
    return silver_holdings(read_table(spark, base_dir, "holding_reports"))


def scoped(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Recent, confident silver trades: the input of the gold views."""
    raw = prune_raw_filing_date(read_table(spark, base_dir, "insider_filings"), params.cutoff)
    return views.scope(silver_trades(raw), params)


def sentiment(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Company-day insider sentiment over the scope; the input of the sentiment reports."""
    return views.insider_sentiment(scoped(spark, base_dir, params))


def resolved_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of quarterly positions that no later load has replaced, filing dates parsed."""
    lines = read_table(spark, base_dir, "quarterly_positions")
    return positions.latest_lines(silver_holdings(lines, ("line_id", "quarter_date", "ingest_time")))


# Silver loads and dimensions ---------------------------------------------------------------

def insider_silver_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw insider rows into silver trades and the companies and insiders dimensions; return silver trades."""
    root = new_run_folder(spark, "insider_silver_load")
    paths = stages.load_insider_silver(spark, read_table(spark, base_dir, "insider_filings"), root)
    return spark.read.schema(TRADE_SCHEMA).parquet(paths[stages.TRADES])


def bronze_ingest(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Land both raw feeds in the bronze layer as received; return the insider rows that this load added.

    ``root`` names a folder whose bronze tables last: each load adds to them."""
    root = root or new_run_folder(spark, "bronze_ingest")
    bronze.land(read_table(spark, base_dir, "holding_reports"), f"{root}/bronze/holding_reports", now)
    return bronze.land(read_table(spark, base_dir, "insider_filings"), f"{root}/bronze/insider_filings", now)


def trade_quarantine_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load valid insider rows into silver trades and quarantine all others; return those with their reasons."""
    root = new_run_folder(spark, "trade_quarantine_load")
    checkpoint_root(spark)
    checked = with_reasons(read_table(spark, base_dir, "insider_filings")).checkpoint()  # for both tables
    bad = F.size("reasons") > 0
    sinks.write_overwrite(silver_trades(checked.where(~bad)), f"{root}/silver/trades")
    return spark.read.parquet(sinks.write_overwrite(checked.where(bad), f"{root}/quarantine/trades"))


def holdings_silver_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw holding reports into silver holdings and the institutions dimension; return silver holdings."""
    root = new_run_folder(spark, "holdings_silver_load")
    paths = stages.load_holdings_silver(spark, read_table(spark, base_dir, "holding_reports"), root)
    return spark.read.schema(HOLDING_SCHEMA).parquet(paths[stages.HOLDINGS])


def company_dimension_build(spark: SparkSession, base_dir: str, data_date: date = DEFAULT.as_of,
                            run_time: datetime = DEFAULT_NOW) -> DataFrame:
    """Companies from both sources: one row per cik with its smallest name, stamped with the load date and time."""
    dim = dimensions.dim_companies_all_sources(trades(spark, base_dir), holdings(spark, base_dir),
                                               data_date, run_time)
    path = sinks.write_overwrite(dim, f"{new_run_folder(spark, 'company_dimension_build')}/dim_companies")
    return spark.read.parquet(path)


def insider_dimension_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each named insider with each company cik they filed for, under an id derived from the name."""
    dim = dimensions.dim_insider_companies(trades(spark, base_dir))
    path = sinks.write_overwrite(dim, f"{new_run_folder(spark, 'insider_dimension_build')}/dim_insiders")
    return spark.read.parquet(path)


def institution_dimension_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per holder cik with its smallest name and an id derived from the cik."""
    dim = dimensions.dim_institutions(holdings(spark, base_dir))
    path = sinks.write_overwrite(dim, f"{new_run_folder(spark, 'institution_dimension_build')}/dim_institutions")
    return spark.read.parquet(path)


def company_name_history(spark: SparkSession, base_dir: str, as_of: date = DEFAULT.as_of) -> DataFrame:
    """Which name each company id filed under in which period, over both filing sources."""
    columns = ["cik", "company_name", "filing_date"]
    return dimensions.name_history(trades(spark, base_dir).select(columns).unionByName(
        holdings(spark, base_dir).select(columns)), as_of)


def dedup_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver trades with exact repeated rows removed."""
    return incremental.deduplicate(trades(spark, base_dir))


def run_mode_filter(spark: SparkSession, base_dir: str, mode: str = "incremental",
                    params: RunParams = DEFAULT) -> DataFrame:
    """Silver trades a run must process for its mode: full history, the last seven days, or the last day."""
    return trades_filed(spark, base_dir, *incremental.run_mode_range(mode, params.as_of))


def sample_rows(spark: SparkSession, base_dir: str, fraction: float = 0.1) -> DataFrame:
    """A stable sample of silver trades for smaller environments (kept rows depend only on their values)."""
    return incremental.sample_rows(trades(spark, base_dir), fraction)


# Gold views ------------------------------------------------------------------------------

def company_summary(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per company: distinct insiders, trades, buys, sells, mean confidence and latest filing in scope."""
    return views.company_summary(scoped(spark, base_dir, params))


def high_activity_insiders(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Insiders with at least five trades in scope: companies, trades, mean confidence, latest filing."""
    return views.high_activity_insiders(scoped(spark, base_dir, params))


def scored_transactions(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every trade in scope with its value and signal strength band."""
    return views.scored_transactions(scoped(spark, base_dir, params))


def insider_sentiment(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per company and filing day: whether insiders were net buyers or sellers."""
    return sentiment(spark, base_dir, params)


def security_conviction(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per company and security title: count, mean, extremes and relative spread of confidence."""
    return views.security_conviction(scoped(spark, base_dir, params))


def kpi_summary(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Four headline indicators of the scope as text rows."""
    return views.kpi_summary(scoped(spark, base_dir, params), params.as_of, params.environment)


def trade_signals(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every trade in scope as a BUY / SELL signal with value and strength band."""
    return views.trade_signals(scoped(spark, base_dir, params))


def insider_positions(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per company, insider and security: trades, gross shares, mean price, latest filing, mean confidence."""
    return views.insider_positions(scoped(spark, base_dir, params))


def ranked_positions(spark: SparkSession, base_dir: str, k: int = 10, params: RunParams = DEFAULT) -> DataFrame:
    """Each company's k largest insider positions by gross shares, ranked."""
    return views.ranked_positions(insider_positions(spark, base_dir, params), k)


def rolling_activity(spark: SparkSession, base_dir: str, days: int = 7, params: RunParams = DEFAULT) -> DataFrame:
    """Per company and active day: trailing seven-day buys, sells, trades and buy share."""
    return views.rolling_activity(scoped(spark, base_dir, params), days)


def approx_company_summary(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """company_summary with an approximate (HyperLogLog) count of distinct insiders."""
    return views.approx_company_summary(scoped(spark, base_dir, params))


def confidence_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company: approximate quartiles and 90th percentile of confidence scores."""
    return views.confidence_score_quantiles(trades(spark, base_dir))


def insider_institution_convergence(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per normalized company name: recent insider activity beside recent institutional conviction."""
    return views.insider_institution_convergence(scoped(spark, base_dir, params), holdings(spark, base_dir), params)


def insider_cluster_buying(spark: SparkSession, base_dir: str, days: int = 30, min_buyers: int = 3,
                           params: RunParams = DEFAULT) -> DataFrame:
    """Per company and buy day: distinct insiders buying within the trailing window, and whether they form a cluster."""
    # The first days in range look back on buys that were filed before them.
    earlier = params.with_(lookback_days=params.lookback_days + days)
    bought = views.insider_cluster_buying(scoped(spark, base_dir, earlier), days, min_buyers)
    return bought.where(F.col("transaction_date") >= F.lit(params.cutoff))


def filing_delays(spark: SparkSession, base_dir: str, max_days: int = 2) -> DataFrame:
    """Per company: how often insiders filed more than two days after trading."""
    return views.filing_delays(trades(spark, base_dir), max_days)


def late_arrivals(spark: SparkSession, base_dir: str, min_days: int = 30) -> DataFrame:
    """Per filing month: rows loaded more than thirty days after their filing date."""
    return views.late_arrivals(trades(spark, base_dir, keep=("ingest_time",)), min_days)


# Institutional positions by quarter --------------------------------------------------------

def amended_holding_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the holdings table with amended positions replaced by their latest reported lines; return it."""
    root = new_run_folder(spark, "amended_holding_resolution")
    path = sinks.write_overwrite(resolved_positions(spark, base_dir), f"{root}/silver/holdings")
    return spark.read.parquet(path)


def holder_position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder, quarter and issuer: shares and value against the holder's previous reported quarter."""
    return positions.position_changes(resolved_positions(spark, base_dir))


def portfolio_value_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder and quarter: change in portfolio value split into price and trading effects."""
    return positions.value_attribution(holder_position_changes(spark, base_dir))


def portfolio_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per holder and quarter: the holder with the most similar portfolio, and how much they overlap."""
    return positions.portfolio_overlap(resolved_positions(spark, base_dir))


def signal_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company and quarter: insider sentiment beside its institutional holders then and a quarter later."""
    return positions.signal_followup(trades(spark, base_dir), resolved_positions(spark, base_dir),
                                     read_table(spark, base_dir, "quarterly_positions"))


def security_master_build(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write the security master, which names the company behind every issuer that institutions hold; return it.

    With a lasting ``root`` each build replaces the one before."""
    lines = read_table(spark, base_dir, "quarterly_positions").dropDuplicates(["line_id"]).select("cusip", "issuer_name")
    reported = read_table(spark, base_dir, "holding_reports").select("cusip", "issuer_name").unionByName(lines)
    path = f"{root or new_run_folder(spark, 'security_master_build')}/silver/dim_securities"
    return spark.read.parquet(sinks.write_overwrite(securities.security_master(trades(spark, base_dir), reported), path))


def signal_backtest(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT, horizon: int = 90) -> DataFrame:
    """How prices moved after buy and sell signals of each strength, by quarter."""
    return securities.signal_backtest(trades(spark, base_dir), params.as_of, horizon, params.min_score)


def short_swing_profits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profits of insiders who bought and sold the same security within six months."""
    return compliance.short_swing_profits(dedup_facts(spark, base_dir))


def risk_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the risk score and category of every insider trade by filing month; return them."""
    scored = compliance.risk_indicators(trades(spark, base_dir))
    path = f"{new_run_folder(spark, 'risk_indicators')}/gold/risk_indicators"
    return spark.read.parquet(sinks.write_calendar_partitioned(scored, path, "filing_date")).select(scored.columns)


def gold_view_refresh(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Publish the eight gold views under their names and report each view's row count."""
    # The views read only the scope, so the lookback bound can prune the raw scan.
    raw = prune_raw_filing_date(read_table(spark, base_dir, "insider_filings"), params.cutoff)
    stages.publish_gold_views(spark, silver_trades(raw), params)
    return stages.gold_view_counts(spark, views.GOLD_VIEW_NAMES)


def incremental_gold_refresh(spark: SparkSession, base_dir: str, mark: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
                             params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Load the rows that arrived up to ``mark``, then all later ones, into tables that last; return the
    company-days of the sentiment table that the second load added or revised.

    ``root`` names the tables' folder; what it holds already isn't loaded again."""
    root = root or new_run_folder(spark, "incremental_gold_refresh")
    raw = read_table(spark, base_dir, "insider_filings")
    refresh.load_new_trades(raw, root, params, until=mark)
    return refresh.load_new_trades(raw, root, params)


# Reports --------------------------------------------------------------------------------

def kpi_history_backfill(spark: SparkSession, base_dir: str, first: date = date(2024, 1, 1), last: date = date(2024, 12, 31),
                         params: RunParams = DEFAULT, root: str | None = None) -> DataFrame:
    """Store the headline indicators of every night from ``first`` to ``last``, as its run would have
    published them; return those nights.  In a lasting ``root`` other nights stay as they are."""
    raw = read_table(spark, base_dir, "insider_filings").where(
        F.col("ingest_time") <= F.lit(datetime(last.year, last.month, last.day, 23, tzinfo=timezone.utc)))
    cutoff = first - timedelta(days=params.lookback_days)
    nights = kpi_history(silver_trades(prune_raw_filing_date(raw, cutoff), keep=("ingest_time",)), first, last, params)
    root = root or new_run_folder(spark, "kpi_history_backfill")
    return refresh.replace_nights(nights, f"{root}/gold/kpi_history", first, last)


def faulty_file_withdrawal(spark: SparkSession, base_dir: str, first: date = date(2024, 7, 1), last: date = date(2024, 7, 7),
                           params: RunParams = DEFAULT) -> DataFrame:
    """Load all trades, then withdraw every source file with a row that arrived from ``first`` to ``last``
    (UTC); return the company-days whose published sentiment lost trades."""
    root = new_run_folder(spark, "faulty_file_withdrawal")
    raw = read_table(spark, base_dir, "insider_filings")
    withdrawal.load_trades(raw, root, params)
    start, end = (datetime(d.year, d.month, d.day, tzinfo=timezone.utc) for d in (first, last + timedelta(days=1)))
    files = raw.where((F.col("ingest_time") >= F.lit(start)) & (F.col("ingest_time") < F.lit(end))).select("source_file")
    return withdrawal.withdraw_files(files, root, params)


def dashboard_refresh(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT,
                      filters: dashboard.Filters = dashboard.Filters()) -> DataFrame:
    """Store the rows of all 23 dashboard reports under the viewer's filters; return a row count for each."""
    root = new_run_folder(spark, "dashboard_refresh")
    return dashboard.refresh(trades(spark, base_dir), holdings(spark, base_dir), root, params, filters)


def _report_range(params: RunParams):
    return params.cutoff, params.as_of


def institution_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counter: distinct institutions that reported holdings."""
    return reports.institution_count(holdings(spark, base_dir))


def total_aum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counter: total reported market value in billions, as display text."""
    return reports.total_aum(holdings(spark, base_dir))


def average_conviction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counter: mean institutional conviction score to one place."""
    return reports.average_conviction(holdings(spark, base_dir))


def transaction_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard counter: silver trade rows."""
    return reports.transaction_count(trades(spark, base_dir))


def bullish_count(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard counter: company-days on which insiders were net buyers."""
    return reports.bullish_count(sentiment(spark, base_dir, params))


def neutral_share(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard tile: neutral company-day signals and their share of all signals."""
    return reports.neutral_share(sentiment(spark, base_dir, params))


def top_institutions(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Dashboard chart: the institutions with the largest total portfolio value, in millions."""
    return reports.top_institutions(holdings(spark, base_dir), k)


def top_company_activity(spark: SparkSession, base_dir: str, k: int = 10, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard chart: companies with the most buys plus sells in the report date range."""
    return reports.top_company_activity(trades_filed(spark, base_dir, *_report_range(params)), k)


def daily_timeline(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard chart: buys, sells and trades per filing day in the report date range."""
    return reports.daily_timeline(trades_filed(spark, base_dir, *_report_range(params)))


def security_distribution(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Dashboard chart: the most traded security titles."""
    return reports.security_distribution(trades(spark, base_dir), k)


def sentiment_distribution(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard chart: split of company-day sentiment labels with percentages."""
    return reports.sentiment_distribution(sentiment(spark, base_dir, params))


def top_positions(spark: SparkSession, base_dir: str, k: int = 50) -> DataFrame:
    """Dashboard table: the largest single institutional positions by market value."""
    return reports.top_positions(holdings(spark, base_dir), k)


def recent_transactions(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Dashboard table: the latest confident trades as buy or sell signals."""
    return reports.recent_transactions(trades(spark, base_dir), k)


def company_sentiment(spark: SparkSession, base_dir: str, k: int = 50, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard table: company-days and mean confidence per company and sentiment label."""
    return reports.company_sentiment(sentiment(spark, base_dir, params), k)


def security_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard filter choices: distinct security titles."""
    return reports.security_options(trades(spark, base_dir))


def company_options(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard filter choices: distinct company names."""
    return reports.company_options(trades(spark, base_dir))


def sentiment_options(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard filter choices: sentiment labels that occur."""
    return reports.sentiment_options(sentiment(spark, base_dir, params))


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard chart: trades per confidence band with percentages."""
    return reports.score_histogram(trades(spark, base_dir))


def buy_sell_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard table: companies with more than five buys and sells and their buy share."""
    return reports.buy_sell_ratio(trades(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard chart: trades, buys, sells and mean confidence per filing month."""
    return reports.monthly_trend(trades(spark, base_dir))


def last_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard footer: the latest filing date in silver trades."""
    return reports.last_update(trades(spark, base_dir))


def data_freshness(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard footer: days between the reporting date and the latest filing."""
    return reports.data_freshness(trades(spark, base_dir), params.as_of)


def layer_record_counts(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Dashboard footer: rows of silver holdings, silver trades and the sentiment view."""
    return reports.layer_record_counts(holdings(spark, base_dir), trades(spark, base_dir),
                                       sentiment(spark, base_dir, params))


# Data quality -----------------------------------------------------------------------------

TRADES_TABLE, HOLDINGS_TABLE = quality.TRADES_TABLE, quality.HOLDINGS_TABLE
NULL_RATE_COLUMNS = ["cik", "company_name", "filing_date", "insider_name", "security_title",
                     "price_per_share", "acquired_disposed", "confidence_score"]


def table_exists_check(spark: SparkSession, base_dir: str,
                       names: list[str] | None = None) -> DataFrame:
    """Quality check: each named table can be read (an empty table passes); report its row count."""
    names = names or [*INPUT_TABLES, "silver_fact_risk_indicators"]
    frames = [quality.check_table_exists(spark, n, lambda n=n: read_table(spark, base_dir, n)) for n in names]
    return quality.union_all(frames)


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: silver trades has its columns, and the columns the declared contract requires."""
    t = trades(spark, base_dir)
    return quality.run_checks(t, TRADES_TABLE, [
        quality.RequiredColumns(columns=TRADE_COLUMNS),
        quality.RequiredColumns(columns=list(quality.DECLARED_TRADES_CONTRACT.required_columns),
                                name="contract_required_columns"),
    ])


def null_rate_check(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                    max_pct: float = 5.0) -> DataFrame:
    """Quality check: share of NULLs per column of silver trades against a limit."""
    return quality.run_checks(trades(spark, base_dir), TRADES_TABLE,
                              [quality.NullRate(column=c, max_pct=max_pct) for c in (columns or NULL_RATE_COLUMNS)])


def row_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: row counts of both silver facts within their bounds."""
    return quality.union_all([
        quality.run_checks(trades(spark, base_dir), TRADES_TABLE, [quality.RowCount(min_rows=100)]),
        quality.run_checks(holdings(spark, base_dir), HOLDINGS_TABLE, [quality.RowCount(min_rows=50)]),
    ])


def numeric_range_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: both score columns within [0, 100], with the observed extremes."""
    return quality.union_all([
        quality.run_checks(trades(spark, base_dir), TRADES_TABLE, [quality.NumericRange(column="confidence_score")]),
        quality.run_checks(holdings(spark, base_dir), HOLDINGS_TABLE, [quality.NumericRange(column="conviction_score")]),
    ])


def unique_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: no repeated (cik, cusip, filing_date) among fully keyed holdings."""
    return quality.run_checks(holdings(spark, base_dir), HOLDINGS_TABLE, [
        quality.UniqueKey(keys=["cik", "cusip", "filing_date"], name="unique_cik_cusip_filing_date")])


def schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: column names and types of silver trades and of the raw file against the silver schema."""
    check = quality.SchemaMatch(expected=TRADE_SCHEMA, expected_label=f"schema of {TRADES_TABLE}")
    return quality.union_all([
        quality.run_checks(trades(spark, base_dir), TRADES_TABLE, [check]),
        # Without the declared schema, which would supply columns that the file lacks.
        quality.run_checks(spark.read.parquet(table_path(base_dir, "insider_filings")), "insider_filings", [check]),
    ])


def null_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality check: raw rows missing a cik, and missing both cik and price."""
    typed = typed_trades(read_table(spark, base_dir, "insider_filings"))
    return quality.run_checks(typed, "insider_filings", [
        quality.NullKeys(columns=["cik"], name="null_cik"),
        quality.NullKeys(columns=["cik", "price_per_share"], how="all", name="null_cik_and_price"),
    ])


def layer_consistency_check(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Quality check: company keys of the summary view against silver trades and against its scope."""
    t = trades(spark, base_dir)
    s = views.scope(t, params)
    summary = views.company_summary(s)
    return quality.layer_consistency(t, summary, "company_name", "silver").unionByName(
        quality.layer_consistency(s, summary, "company_name", "scope"))


def orphan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traded company names that no institution reports holding under the same exact name."""
    return quality.orphan_keys(holdings(spark, base_dir), trades(spark, base_dir),
                               "issuer_name", "company_name")


def contract_check(spark: SparkSession, base_dir: str,
                   contract: quality.Contract = quality.DECLARED_TRADES_CONTRACT) -> DataFrame:
    """Run the declared trade contract check by check, with an overall verdict."""
    return quality.check_contract_of(spark, lambda: trades(spark, base_dir), TRADE_SCHEMA, TRADES_TABLE, contract)


def quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run of the check history: totals, success rate and SUCCESS / PARTIAL."""
    return quality.quality_summary(read_table(spark, base_dir, "check_results"))


def business_rule_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the side-code and score-range rules on both silver facts."""
    return quality.business_rule_violations(trades(spark, base_dir), TRADES_TABLE, {
        "side_is_a_or_d": quality.side_is_a_or_d(),
        "confidence_in_range": quality.score_in_range("confidence_score"),
    }).unionByName(quality.business_rule_violations(holdings(spark, base_dir), HOLDINGS_TABLE, {
        "conviction_in_range": quality.score_in_range("conviction_score"),
    }))


def _suite_results(spark: SparkSession, base_dir: str, params: RunParams) -> DataFrame:
    try:
        t = trades(spark, base_dir)
        gold = stages.publish_gold_views(spark, t, params)
    except Exception as exc:  # a table that can't be read fails its checks, not the job
        return stages.failed_suite(spark, type(exc).__name__)
    return stages.quality_suite(spark, t, gold, views.scope(t, params))


def quality_check_suite(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT,
                        run_id: str = "quality_check_suite", now: datetime = DEFAULT_NOW) -> DataFrame:
    """Run the standard checks, append them to the check history (partitioned by
    execution date) and return them."""
    root = new_run_folder(spark, "quality_check_suite")
    results = _suite_results(spark, base_dir, params)
    history_path = f"{root}/audit/check_history"
    sinks.write_append(history.quality_history_rows(results, run_id, params.as_of, now), history_path,
                       ["execution_date"])
    stored = spark.read.parquet(history_path)
    summary = quality.quality_summary(stored).first()
    log.info("quality checks: %s of %s passed (%s%%), %s", summary["passed"], summary["total"],
             summary["success_rate"], summary["overall_status"])
    return stored.select("table_name", "check_name", "status", "message",
                         F.lit(quality.ERROR).alias("severity"))


def quality_history(spark: SparkSession, base_dir: str, run_id: str = "quality_check_suite",
                    params: RunParams = DEFAULT, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The check history after appending one run of the standard checks."""
    root = new_run_folder(spark, "quality_history")
    path = f"{root}/audit/check_history"
    sinks.write_append(read_table(spark, base_dir, "check_results"), path, ["execution_date"])
    new_rows = history.quality_history_rows(_suite_results(spark, base_dir, params), run_id, params.as_of, now)
    sinks.write_append(new_rows, path, ["execution_date"])
    return spark.read.parquet(path).select(*read_table(spark, base_dir, "check_results").columns)


# Run history -------------------------------------------------------------------------------

def task_run_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every task attempt, folded from the task event log."""
    return history.task_run_states(read_table(spark, base_dir, "task_events"))


def run_summary(spark: SparkSession, base_dir: str, critical=history.DEFAULT_CRITICAL) -> DataFrame:
    """Per run: task outcome counts, duration, status and failed task list."""
    return history.run_summary(task_run_states(spark, base_dir), read_table(spark, base_dir, "job_runs"), critical)


def error_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One error-log record per failed task attempt."""
    return history.error_records(read_table(spark, base_dir, "task_events"))


def failed_tasks(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Failed task attempts with their error, for all runs or one run."""
    return history.failed_tasks(task_run_states(spark, base_dir), run_id)


def repairable_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tasks of runs with at least one failed attempt, with the last attempt's status."""
    return history.repairable_tasks(task_run_states(spark, base_dir))


def repair_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair-history records with a readable repair id and a status."""
    return history.repair_records(read_table(spark, base_dir, "repair_log"))


def recent_runs(spark: SparkSession, base_dir: str, k: int = 5, run_id: str | None = None) -> DataFrame:
    """The newest runs with status and task counts, or one run by id."""
    return history.recent_runs(run_summary(spark, base_dir), k, run_id)


def run_task_timeline(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """One run's task attempts in start order (default: the newest run)."""
    return history.run_task_timeline(task_run_states(spark, base_dir), read_table(spark, base_dir, "job_runs"),
                                     run_id)


def audit_retention_prune(spark: SparkSession, base_dir: str, days: int = 90,
                          params: RunParams = DEFAULT) -> DataFrame:
    """Rewrite the check history keeping whole execution-date partitions inside the
    retention window.  The rewrite reads only those partitions (partition pruning) and
    goes to a new location."""
    root = new_run_folder(spark, "audit_retention_prune")
    current = sinks.write_append(read_table(spark, base_dir, "check_results"), f"{root}/check_history",
                                 ["execution_date"])
    kept = history.retention_prune(spark.read.parquet(current), params.as_of, days)
    pruned = sinks.write_overwrite(kept, f"{root}/check_history_pruned", ["execution_date"])
    return spark.read.parquet(pruned).select(*read_table(spark, base_dir, "check_results").columns)


def declared_schema_append(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Insert run headers into the fixed-schema run audit table."""
    root = new_run_folder(spark, "declared_schema_append")
    runs = read_table(spark, base_dir, "job_runs")
    path = sinks.append_declared(runs, f"{root}/audit/pipeline_runs", PIPELINE_RUN_SCHEMA,
                                 {"status": "RUNNING", "created_at": now, "updated_at": now},
                                 partition_by=["execution_date"])
    return spark.read.parquet(path).select(*PIPELINE_RUN_SCHEMA.fieldNames())


# Incremental processing --------------------------------------------------------------------

def watermark_advance(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """New bookmarks for every source-target pair from the rows that arrived since each mark."""
    return incremental.watermark_advance(read_table(spark, base_dir, "load_marks"), {
        "bronze.insider_filings": read_table(spark, base_dir, "insider_filings"),
        "bronze.holding_reports": read_table(spark, base_dir, "holding_reports"),
    }, now)


def stale_sources(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Source-target pairs whose bookmark is missing or older than the reporting date."""
    expected = spark.createDataFrame([("bronze.task_events", "audit.task_runs")],
                                     "source_table string, target_table string")
    return incremental.stale_sources(read_table(spark, base_dir, "load_marks"), params.as_of, expected)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the input tables."""
    return sinks.table_row_counts({n: read_table(spark, base_dir, n) for n in INPUT_TABLES})


def table_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first rows of silver trades, newest filing first."""
    t = trades(spark, base_dir)
    order = [F.col("filing_date").desc_nulls_last()] + [F.col(c).asc_nulls_first()
                                                         for c in TRADE_COLUMNS if c != "filing_date"]
    return preview_rows(t, n, order)


def calendar_partition_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write silver trades by filing year and month and holdings by year and quarter; return trades read back."""
    root = new_run_folder(spark, "calendar_partition_write")
    t_path = sinks.write_calendar_partitioned(trades(spark, base_dir), f"{root}/silver/trades", "filing_date", "month")
    sinks.write_calendar_partitioned(holdings(spark, base_dir), f"{root}/silver/holdings", "filing_date", "quarter")
    return spark.read.parquet(t_path).select(*TRADE_COLUMNS, F.col("year").cast("int"), F.col("month").cast("int"))


def watermark_incremental_load(spark: SparkSession, base_dir: str, now: datetime = DEFAULT_NOW,
                               source: str = "bronze.insider_filings",
                               target: str = "silver.fact_insider_transactions") -> DataFrame:
    """Append the insider rows that arrived after the stored bookmark to silver, then
    write and return the advanced bookmark."""
    root = new_run_folder(spark, "watermark_incremental_load")
    marks = read_table(spark, base_dir, "load_marks")
    mark = (marks.where((F.col("source_table") == source) & (F.col("target_table") == target))
            .agg(F.max("last_processed_timestamp").alias("ts"),
                 F.max_by("last_processed_date", "last_processed_timestamp").alias("d")).first())
    old_ts, old_date = mark["ts"], mark["d"]
    raw = read_table(spark, base_dir, "insider_filings")
    batch = raw if old_ts is None else raw.where(F.col("ingest_time") > F.lit(old_ts))
    result = incremental.load_after_mark(spark, batch, f"{root}/silver/trades", f"{root}/audit/load_marks",
                                         source, target, old_ts, old_date, now)
    return result


def trade_upsert_merge(spark: SparkSession, base_dir: str,
                       cut: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Merge the rows that arrived after ``cut`` into the silver table loaded before it; only the
    months that they touch are written again."""
    path = f"{new_run_folder(spark, 'trade_upsert_merge')}/silver/trades"
    cleaned = trades(spark, base_dir, keep=("ingest_time",))
    incremental.write_by_key_month(cleaned.where(F.col("ingest_time") <= F.lit(cut)).select(*TRADE_COLUMNS), path)
    incremental.merge_by_key_month(cleaned.where(F.col("ingest_time") > F.lit(cut)), path)
    return spark.read.parquet(path).select(*TRADE_COLUMNS)


def schema_evolving_append(spark: SparkSession, base_dir: str,
                           cut: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Append a batch with extra columns to silver trades, widening its schema."""
    root = new_run_folder(spark, "schema_evolving_append")
    cleaned = trades(spark, base_dir, keep=("source_file", "ingest_time"))
    path = f"{root}/silver/trades"
    sinks.write_append(cleaned.where(F.col("ingest_time") <= F.lit(cut)).select(*TRADE_COLUMNS), path)
    sinks.append_widening(cleaned.where(F.col("ingest_time") > F.lit(cut)), path)
    return sinks.read_widened(spark, path).select(*TRADE_COLUMNS, "source_file", "ingest_time")


def repair_date_range(spark: SparkSession, base_dir: str, start: date = date(2024, 3, 1),
                      end: date = date(2024, 3, 31),
                      loaded_before: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Rebuild one filing-date range of a silver table loaded before ``loaded_before``
    from all raw rows now present, keeping rows outside the range."""
    root = new_run_folder(spark, "repair_date_range")
    cleaned = trades(spark, base_dir, keep=("ingest_time",))
    existing_path = sinks.write_calendar_partitioned(
        cleaned.where(F.col("ingest_time") <= F.lit(loaded_before)).select(*TRADE_COLUMNS),
        f"{root}/silver/trades", "filing_date", "month")
    existing = spark.read.parquet(existing_path)
    path = incremental.repair_partitions(spark, existing_path, existing,
                                         trades_filed(spark, base_dir, start, end), start, end)
    return spark.read.parquet(path).select(*TRADE_COLUMNS)


# Streams ---------------------------------------------------------------------------------------

def _insider_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.table_stream(spark, table_path(base_dir, "insider_filings"), RAW_INSIDER_SCHEMA)


def incremental_trade_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw insider file into silver trades, each file once across restarts."""
    root = new_run_folder(spark, "incremental_trade_ingest")
    ckpt = f"{checkpoint_root(spark)}/{root.rsplit('/', 2)[-2]}-{root.rsplit('-', 1)[-1]}"
    streams.ingest_trades(_insider_stream(spark, base_dir), f"{root}/silver/trades", ckpt)
    return spark.read.schema(TRADE_SCHEMA).parquet(f"{root}/silver/trades")


def trade_signal_stream(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Stream trade signals out of arriving raw insider rows."""
    root = new_run_folder(spark, "trade_signal_stream")
    ckpt = f"{checkpoint_root(spark)}/trade_signal_stream-{root.rsplit('-', 1)[-1]}"
    streams.stream_trade_signals(_insider_stream(spark, base_dir), params, f"{root}/gold/trade_signals", ckpt)
    return spark.read.parquet(f"{root}/gold/trade_signals")


def streaming_daily_sentiment(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Keep company-day sentiment current from a stream of raw rows, late rows included."""
    root = new_run_folder(spark, "streaming_daily_sentiment")
    ckpt = f"{checkpoint_root(spark)}/streaming_daily_sentiment-{root.rsplit('-', 1)[-1]}"
    streams.stream_daily_sentiment(_insider_stream(spark, base_dir), params, f"{root}/gold/sentiment", ckpt)
    return streams.read_month_partitioned(spark, f"{root}/gold/sentiment", sentiment(spark, base_dir, params).schema)


def streaming_task_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep task attempt states current from the event feed, counting redelivered events once."""
    root = new_run_folder(spark, "streaming_task_states")
    ckpt = f"{checkpoint_root(spark)}/streaming_task_states-{root.rsplit('-', 1)[-1]}"
    events = streams.table_stream(spark, table_path(base_dir, "task_events"), TASK_EVENT_SCHEMA)
    streams.stream_task_states(events, f"{root}/audit/task_states", ckpt)
    return streams.read_bucketed(spark, f"{root}/audit/task_states", task_run_states(spark, base_dir).schema)


# Identity, classification, layout and the nightly run ----------------------------------------

def company_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group company ids linked by shared names (and names by shared ids) across both sources."""
    t, h = trades(spark, base_dir), holdings(spark, base_dir)
    edges = identity.identity_edges(t, h)
    ids = t.select("cik").unionByName(h.select("cik")).where(F.col("cik").isNotNull())
    return identity.company_identity_groups(edges, ids)


def signal_strength_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train a model of the signal strength band and score the held-out fifth of trades."""
    return classifier.train_and_score(trades(spark, base_dir))


def table_optimization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact and cluster the five silver tables, collect statistics, and report row counts."""
    root = new_run_folder(spark, "table_optimization")
    paths = stages.load_insider_silver(spark, read_table(spark, base_dir, "insider_filings"), root)
    paths.update(stages.load_holdings_silver(spark, read_table(spark, base_dir, "holding_reports"), root))
    t, h = spark.read.parquet(paths[stages.TRADES]), spark.read.parquet(paths[stages.HOLDINGS])
    paths[stages.COMPANIES] = sinks.write_overwrite(
        dimensions.dim_companies_all_sources(t, h, DEFAULT.as_of, DEFAULT_NOW), f"{root}/silver/companies")
    paths[stages.INSIDERS] = sinks.write_overwrite(dimensions.dim_insider_companies(t), f"{root}/silver/insiders")
    tables = {k: paths[k] for k in (stages.TRADES, stages.HOLDINGS, stages.COMPANIES, stages.INSIDERS,
                                    stages.INSTITUTIONS)}
    return stages.optimize_tables(spark, tables, root).select("table_name", "row_count")


def nightly_run(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT) -> DataFrame:
    """Run silver, gold, quality and layout in sequence, logging task events and the run's status."""
    return daily_run(spark, base_dir, params).run()


def daily_run(spark: SparkSession, base_dir: str, params: RunParams = DEFAULT, root: str | None = None) -> DailyRun:
    """A daily run over the tables of ``base_dir``, to be run and, if it fails, repaired."""
    return DailyRun(spark, root or new_run_folder(spark, "nightly_run"), lambda: read_table(spark, base_dir, "insider_filings"),
                    lambda: read_table(spark, base_dir, "holding_reports"), params)
