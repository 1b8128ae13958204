"""Analytical views over recent, confident insider trades.

Each view is a ``DataFrame -> DataFrame`` function over the *scope*: silver trades
filed on or after ``as_of - lookback_days`` with ``confidence_score >= min_score``.
Grouped views aggregate in one pass with partial (map-side) aggregation, so a company
that holds a large share of all rows costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.dates import utc_date
from formwatch.functions.labels import is_buy, is_sell, name_key, sentiment_label, signal_strength
from formwatch.functions.rounding import (exact_sum, half_up_ratio, mean_half_up_fraction,
                                          mean_half_up_whole, plain_decimal_text,
                                          exact_product)
from formwatch.params import RunParams

GOLD_VIEW_NAMES = [
    "company_summary", "high_activity_insiders", "scored_transactions", "insider_sentiment",
    "security_conviction", "kpi_summary", "trade_signals", "insider_positions",
]


def lookback_filter(df: DataFrame, as_of, days: int = 365, col: str = "filing_date") -> DataFrame:
    """Rows with ``col >= as_of - days``: inclusive, no upper bound; NULL dates drop."""
    return df.where(F.col(col) >= F.date_sub(F.lit(as_of).cast("date"), days))


def score_filter(df: DataFrame, min_score: int = 50, col: str = "confidence_score") -> DataFrame:
    """Rows with a score of at least ``min_score``; NULL scores drop."""
    return df.where(F.col(col) >= F.lit(min_score))


def scope(trades: DataFrame, params: RunParams) -> DataFrame:
    """Recent, confident trades: the input of every gold view.  Both predicates compare
    typed columns, so on a typed silver table they reach the Parquet scan."""
    return score_filter(lookback_filter(trades, params.as_of, params.lookback_days), params.min_score)


def _side_counts(buy_name: str = "buys", sell_name: str = "sells"):
    return [F.count_if(is_buy()).alias(buy_name), F.count_if(is_sell()).alias(sell_name)]


def company_summary(scoped: DataFrame) -> DataFrame:
    """Per company: distinct insiders, trades, buys, sells, mean confidence, latest filing."""
    return scoped.groupBy("company_name").agg(
        F.count_distinct("insider_name").alias("num_insiders"),
        F.count(F.lit(1)).alias("total_transactions"),
        *_side_counts("total_buys", "total_sells"),
        mean_half_up_whole("confidence_score").alias("avg_confidence"),
        F.max("filing_date").alias("latest_filing_date"),
    )


def high_activity_insiders(scoped: DataFrame, min_trades: int = 5) -> DataFrame:
    """Insiders with at least ``min_trades`` trades in scope."""
    return (scoped.groupBy("insider_name").agg(
        F.count_distinct("company_name").alias("num_companies"),
        F.count(F.lit(1)).alias("total_transactions"),
        mean_half_up_whole("confidence_score").alias("avg_confidence"),
        F.max("filing_date").alias("latest_transaction"),
    ).where(F.col("total_transactions") >= min_trades))


def _transaction_value():
    return exact_product(F.col("shares"), F.col("price_per_share"), 2)


def scored_transactions(scoped: DataFrame) -> DataFrame:
    """Every trade in scope with its value and signal strength band."""
    return scoped.select(
        "company_name", "insider_name", "filing_date", "transaction_date", "acquired_disposed",
        "shares", "price_per_share", _transaction_value().alias("transaction_value"),
        "confidence_score", signal_strength().alias("signal_strength"),
    )


def sentiment_counts(scoped: DataFrame) -> DataFrame:
    """Per company and filing day: buys, sells, rows and the sum of their scores.

    Counts of separate loads add up, so a stored table can be brought up to date from them."""
    return scoped.groupBy("company_name", "filing_date").agg(
        *_side_counts("buy_count", "sell_count"), F.count(F.lit(1)).alias("total_transactions"),
        F.sum("confidence_score").alias("score_sum"))


def sentiment_of_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        "company_name", "filing_date", "buy_count", "sell_count", "total_transactions",
        half_up_ratio(F.col("buy_count") * 100, "total_transactions").alias("buy_percentage"),
        half_up_ratio("score_sum", "total_transactions").alias("avg_confidence"),
        sentiment_label("buy_count", "sell_count").alias("sentiment"),
    )


def insider_sentiment(scoped: DataFrame) -> DataFrame:
    """Per company and filing day: buys, sells, buy share of all rows, mean confidence and
    a BULLISH / BEARISH / NEUTRAL label."""
    return sentiment_of_counts(sentiment_counts(scoped))


def security_conviction(scoped: DataFrame) -> DataFrame:
    """Per company and security title: spread of confidence scores."""
    g = scoped.groupBy("company_name", "security_title").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        mean_half_up_whole("confidence_score").alias("avg_conviction_score"),
        F.max("confidence_score").alias("_max"),
        F.min("confidence_score").alias("_min"),
        F.max("filing_date").alias("latest_date"),
    )
    return g.select(
        "company_name", "security_title", "transaction_count", "avg_conviction_score",
        F.col("_max").cast("double").alias("max_conviction_score"),
        F.col("_min").cast("double").alias("min_conviction_score"),
        "latest_date",
        half_up_ratio((F.col("_max").cast("bigint") - F.col("_min")) * 100, "_max").alias("conviction_volatility"),
    )


KPI_METRICS = ["Total Transactions", "Total Companies", "Total Insiders", "Avg Confidence Score"]


def kpi_summary(scoped: DataFrame, as_of, environment: str = "production") -> DataFrame:
    """Four text rows of headline metrics, computed in a single aggregation pass."""
    one = scoped.agg(
        F.count(F.lit(1)).cast("string").alias("Total Transactions"),
        F.count_distinct("company_name").cast("string").alias("Total Companies"),
        F.count_distinct("insider_name").cast("string").alias("Total Insiders"),
        plain_decimal_text(mean_half_up_whole("confidence_score")).alias("Avg Confidence Score"),
    )
    long = one.unpivot([], KPI_METRICS, "metric_name", "metric_value")
    return long.select(
        F.lit(as_of.isoformat()).alias("metric_date"), "metric_name", "metric_value",
        F.lit(environment).alias("environment"),
    )


def trade_signals(scoped: DataFrame) -> DataFrame:
    """Every trade in scope as a BUY / SELL signal (NULL for any other side code)."""
    signal_type = F.when(is_buy(), F.lit("BUY")).when(is_sell(), F.lit("SELL"))
    return scoped.select(
        "company_name", "insider_name", "security_title",
        F.col("filing_date").alias("signal_date"), "transaction_date",
        signal_type.alias("signal_type"), "shares", "price_per_share",
        _transaction_value().alias("transaction_value"), "confidence_score",
        signal_strength().alias("signal_strength"),
    )


def insider_positions(scoped: DataFrame) -> DataFrame:
    """Per company, insider and security: trades, gross shares, mean price, latest filing
    and mean confidence.  Sells add to total_shares; they do not net."""
    return scoped.groupBy("company_name", "insider_name", "security_title").agg(
        F.count(F.lit(1)).alias("holding_count"),
        F.sum("shares").alias("total_shares"),
        mean_half_up_fraction("price_per_share").alias("avg_price"),
        F.max("filing_date").alias("latest_update"),
        mean_half_up_whole("confidence_score").alias("avg_confidence"),
    )


def ranked_positions(positions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` positions of each company by gross shares.

    The rank filter lets Spark insert a partial per-task top-k (WindowGroupLimit) ahead
    of the shuffle, so a company with a very large number of positions sends at most
    ``k`` rows per task."""
    w = Window.partitionBy("company_name").orderBy(
        F.col("total_shares").desc_nulls_last(),
        F.col("insider_name").asc_nulls_last(),
        F.col("security_title").asc_nulls_last(),
    )
    return (positions.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k))


def rolling_activity(scoped: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day buys, sells, total and buy share per company and active day.

    Rows are first reduced to one per company-day, so the window only ever sees one row
    per calendar day of a company, however many trades that company has."""
    daily = scoped.groupBy("company_name", "filing_date").agg(
        *_side_counts("b", "s"), F.count(F.lit(1)).alias("t"))
    w = (Window.partitionBy("company_name")
         .orderBy(F.unix_date(F.col("filing_date")))
         .rangeBetween(-(days - 1), 0))
    rolled = daily.select(
        "company_name", "filing_date",
        F.sum("b").over(w).alias("buys_7d"),
        F.sum("s").over(w).alias("sells_7d"),
        F.sum("t").over(w).alias("total_7d"),
    )
    return rolled.withColumn("buy_share_7d", half_up_ratio(F.col("buys_7d") * 100, "total_7d"))


def approx_company_summary(scoped: DataFrame, rsd: float = 0.01) -> DataFrame:
    """company_summary with a HyperLogLog++ estimate of distinct insiders.

    Unlike an exact distinct count, the estimate merges fixed-size sketches, so it needs
    no shuffle on (company, insider) pairs."""
    return scoped.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        *_side_counts("total_buys", "total_sells"),
        F.approx_count_distinct("insider_name", rsd).alias("approx_insiders"),
    )


def confidence_score_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company: count and approximate 25th, 50th, 75th and 90th percentile scores
    (Greenwald-Khanna sketches merged across tasks, rank error about 1/accuracy)."""
    scored = trades.where(F.col("confidence_score").isNotNull())
    q = F.percentile_approx("confidence_score", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = scored.groupBy("company_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("company_name", "n", *[F.col("q")[i].cast("int").alias(name)
                                          for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def insider_institution_convergence(scoped: DataFrame, holdings: DataFrame, params: RunParams) -> DataFrame:
    """Per company key: recent insider buys, sells and trades beside recent institutional
    holders, mean conviction and market value, for keys present on both sides.

    Both sides are first reduced by partial aggregation (per company name, and per
    issuer name and holder), so the name key, whose Unicode step runs in Python, is
    computed on those few rows only; the two keyed aggregates are then joined."""
    insider = (scoped.groupBy("company_name")
               .agg(*_side_counts("buys", "sells"), F.count(F.lit(1)).alias("trades"))
               .withColumn("company_key", name_key("company_name"))
               .where(F.col("company_key").isNotNull())
               .groupBy("company_key").agg(F.sum("trades").alias("trades"), F.sum("buys").alias("buys"),
                                           F.sum("sells").alias("sells")))
    recent = lookback_filter(holdings, params.as_of, params.lookback_days).where(
        F.col("conviction_score").isNotNull())
    holder = (recent.groupBy("issuer_name", "cik")
              .agg(F.sum("conviction_score").alias("s"), F.count("conviction_score").alias("n"),
                   exact_sum("market_value").alias("mv"), F.sum("market_value").alias("rough_mv"))
              .withColumn("company_key", name_key("issuer_name"))
              .where(F.col("company_key").isNotNull())
              .groupBy("company_key").agg(
                  F.count_distinct("cik").alias("holders"),
                  half_up_ratio(F.sum("s"), F.sum("n")).alias("avg_conviction"),
                  F.coalesce(F.when(F.count("mv") == F.count("rough_mv"), F.try_sum("mv")).cast("double"),
                             F.sum("rough_mv")).alias("market_value")))
    return insider.join(holder, "company_key").select(
        "company_key", "trades", "buys", "sells", "holders", "avg_conviction", "market_value")


def insider_cluster_buying(scoped: DataFrame, days: int = 30, min_buyers: int = 3) -> DataFrame:
    """Per company and day with insider buying: how many distinct insiders bought within
    the trailing ``days`` days (by transaction date), and whether that makes a buying
    cluster (at least ``min_buyers``).

    A sliding distinct count is computed without collecting insider sets: each
    insider's buy days become intervals during which the insider counts as an active
    buyer (from a buy day until ``days - 1`` days later or the insider's next buy day),
    intervals become +1 / -1 events, and a running sum of the events per company gives
    the number of active buyers.  Every window holds one row per company and calendar
    day, so a company with very many trades costs no more than its number of days."""
    buy_days = (scoped.where(is_buy() & F.col("insider_name").isNotNull()
                             & F.col("transaction_date").isNotNull())
                .select("company_name", "insider_name", F.col("transaction_date").alias("day"))
                .distinct())
    per_insider = Window.partitionBy("company_name", "insider_name").orderBy("day")
    intervals = buy_days.withColumn("next_day", F.lead("day").over(per_insider)).withColumn(
        "last_day", F.least(F.date_add("day", days - 1), F.date_sub("next_day", 1)))
    events = (intervals.select("company_name", "day", F.lit(1).alias("delta"))
              .unionByName(intervals.select("company_name", F.date_add("last_day", 1).alias("day"),
                                            F.lit(-1).alias("delta")))
              .groupBy("company_name", "day").agg(F.sum("delta").alias("delta")))
    running = Window.partitionBy("company_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    active = events.withColumn("active_buyers", F.sum("delta").over(running))
    company_days = buy_days.groupBy("company_name", "day").agg(F.count(F.lit(1)).alias("buyers_that_day"))
    return (company_days.join(active, ["company_name", "day"])
            .select("company_name", F.col("day").alias("transaction_date"), "buyers_that_day",
                    F.col("active_buyers").cast("bigint").alias("active_buyers"),
                    (F.col("active_buyers") >= min_buyers).alias("is_cluster")))


def filing_delays(trades: DataFrame, max_days: int = 2) -> DataFrame:
    """Per company: trades with both dates, how many were filed more than ``max_days``
    after the trade, their share (half up, 2 places), the longest and the mean delay in
    days, and trades filed before their own transaction date (a data error)."""
    lag = F.datediff("filing_date", "transaction_date")
    dated = trades.where(F.col("filing_date").isNotNull() & F.col("transaction_date").isNotNull())
    g = dated.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(lag > max_days).alias("late_trades"),
        F.max(lag).alias("max_delay_days"),
        F.sum(lag).alias("_s"),
        F.count_if(lag < 0).alias("filed_before_trade"),
    )
    return g.select(
        "company_name", "trades", "late_trades",
        half_up_ratio(F.col("late_trades") * 100, "trades").alias("late_share"),
        "max_delay_days", half_up_ratio("_s", "trades").alias("avg_delay_days"), "filed_before_trade")


def late_arrivals(trades_with_ingest: DataFrame, min_days: int = 30) -> DataFrame:
    """Per filing month: rows, rows loaded more than ``min_days`` after their filing date
    (by the UTC date of ingest_time), and the longest such delay.  This is the overlap
    an incremental load keyed on filing dates would have to re-read."""
    delay = F.datediff(utc_date("ingest_time"), F.col("filing_date"))
    dated = trades_with_ingest.where(F.col("filing_date").isNotNull())
    return dated.groupBy(F.trunc("filing_date", "month").alias("filing_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > min_days).alias("late_rows"),
        F.max(delay).alias("max_delay_days"))
