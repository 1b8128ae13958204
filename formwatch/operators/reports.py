"""Dashboard reports: counters, charts, tables, filter choices and footers.

Reports over ``trades`` and ``holdings`` take silver tables with no lookback or score
filter unless stated; reports over ``sentiment`` take the output of
``views.insider_sentiment`` and so inherit its scope.  Top-k reports sort on every
output column after the stated key so that ties resolve the same way on every run,
and Spark plans them as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.dates import utc_month_start
from formwatch.functions.labels import BEARISH, BULLISH, NEUTRAL, is_buy, is_sell, score_band
from formwatch.functions.rounding import (EXACT_DECIMAL, exact_sum, half_up_ratio, scaled_sum,
                                          mean_half_up_fraction, mean_half_up_whole,
                                          plain_decimal_text, exact_product)


def date_range_filter(df: DataFrame, start, end, col: str = "filing_date") -> DataFrame:
    """Report filter: ``col`` in [start, end], both inclusive; NULL dates drop."""
    return df.where(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def conviction_filter(holdings: DataFrame, min_score: int = 50) -> DataFrame:
    """Report filter on holdings: conviction_score of at least ``min_score``."""
    return holdings.where(F.col("conviction_score") >= F.lit(min_score))


def security_type_filter(trades: DataFrame, titles=None) -> DataFrame:
    """Report filter on security titles.  ``titles`` is None (all), a list, or a
    DataFrame with a ``security_title`` column (applied as a semi join)."""
    if titles is None:
        return trades
    if isinstance(titles, DataFrame):
        return trades.join(titles.select("security_title").distinct(), "security_title", "left_semi")
    return trades.where(F.col("security_title").isin(list(titles)))


# Counters ------------------------------------------------------------------------------

def institution_count(holdings: DataFrame) -> DataFrame:
    return holdings.agg(F.count_distinct("cik").alias("value"))


def total_aum(holdings: DataFrame) -> DataFrame:
    """'$' + total market value in billions (2 places, half up) + 'B'; NULL if no values."""
    billions = F.round(exact_sum("market_value") / F.lit(1_000_000_000), 2)
    # A sum beyond the exact decimals is shown from the double sum.
    total = F.sum("market_value") / F.lit(1e9)
    rough = F.when(total.isNotNull(), F.regexp_replace(F.format_string("%.2f", total), "0$", ""))
    text = F.coalesce(plain_decimal_text(billions), rough)
    return holdings.agg(F.when(text.isNotNull(), F.concat(F.lit("$"), text, F.lit("B"))).alias("value"))


def average_conviction(holdings: DataFrame) -> DataFrame:
    return holdings.agg(mean_half_up_whole("conviction_score", 1).alias("value"))


def transaction_count(trades: DataFrame) -> DataFrame:
    return trades.agg(F.count(F.lit(1)).alias("value"))


def bullish_count(sentiment: DataFrame) -> DataFrame:
    return sentiment.agg(F.count_if(F.col("sentiment") == BULLISH).alias("value"))


def neutral_share(sentiment: DataFrame) -> DataFrame:
    """Signals, neutral signals (NULL when there are no rows) and their share."""
    g = sentiment.agg(
        F.count(F.lit(1)).alias("total_signals"),
        F.sum(F.when(F.col("sentiment") == NEUTRAL, 1).otherwise(0)).cast("bigint").alias("neutral_signals"),
    )
    return g.withColumn("neutral_percentage",
                        half_up_ratio(F.col("neutral_signals") * 100, "total_signals"))


# Charts and tables ------------------------------------------------------------------------

def top_institutions(holdings: DataFrame, k: int = 15) -> DataFrame:
    """Holders with the largest summed market value, in millions (1 place)."""
    g = (holdings.where(F.col("market_value").isNotNull())
         .groupBy(F.col("company_name").alias("Institution"))
         .agg(scaled_sum("market_value", 1_000_000, 1).alias("Portfolio_Value_M")))
    return g.orderBy(F.col("Portfolio_Value_M").desc(), F.col("Institution").asc_nulls_last()).limit(k)


def top_company_activity(trades: DataFrame, k: int = 10) -> DataFrame:
    g = trades.groupBy(F.col("company_name").alias("Company")).agg(
        F.count_if(is_buy()).alias("Buys"), F.count_if(is_sell()).alias("Sells"))
    return g.orderBy((F.col("Buys") + F.col("Sells")).desc(), F.col("Company").asc_nulls_last()).limit(k)


def daily_timeline(trades: DataFrame) -> DataFrame:
    """Per filing day with rows: buys, sells and all transactions.  No gap filling."""
    return (trades.where(F.col("filing_date").isNotNull())
            .groupBy("filing_date").agg(
                F.count_if(is_buy()).alias("Buys"), F.count_if(is_sell()).alias("Sells"),
                F.count(F.lit(1)).alias("Total_Transactions")))


def security_distribution(trades: DataFrame, k: int = 8) -> DataFrame:
    g = (trades.where(F.col("security_title").isNotNull())
         .groupBy("security_title").agg(F.count(F.lit(1)).alias("count")))
    return g.orderBy(F.col("count").desc(), F.col("security_title").asc()).limit(k)


def _share_of_total(counts: DataFrame, count_col: str, out_col: str) -> DataFrame:
    """Add each row's percentage of the column total.  Only for a handful of rows (one
    per label): the total is a window over the whole, tiny, aggregated frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out_col, half_up_ratio(F.col(count_col) * 100, total))


def sentiment_distribution(sentiment: DataFrame) -> DataFrame:
    g = (sentiment.where(F.col("sentiment").isNotNull())
         .groupBy("sentiment").agg(F.count(F.lit(1)).alias("count")))
    return _share_of_total(g, "count", "percentage")


def top_positions(holdings: DataFrame, k: int = 50, min_conviction: int | None = None) -> DataFrame:
    """The largest single positions by (unrounded) market value."""
    rows = holdings.where(F.col("market_value").isNotNull() & F.col("conviction_score").isNotNull())
    if min_conviction is not None:
        rows = conviction_filter(rows, min_conviction)
    top = rows.orderBy(
        F.col("market_value").desc(), F.col("issuer_name").asc_nulls_last(),
        F.col("company_name").asc_nulls_last(), F.col("filing_date").asc_nulls_last(),
        F.col("conviction_score").asc_nulls_last()).limit(k)
    return top.select(
        F.col("issuer_name").alias("Stock"),
        F.round(F.col("market_value").try_cast(EXACT_DECIMAL) / F.lit(1_000_000), 2).cast("double").alias("Position_M"),
        F.col("conviction_score").alias("Conviction"),
        F.col("company_name").alias("Institution"),
        F.col("filing_date").alias("Latest_Update"),
    )


def recent_transactions(trades: DataFrame, k: int = 100, min_score: int = 50) -> DataFrame:
    """The latest confident trades as BUY (side 'A') or SELL (anything else) signals."""
    rows = trades.where(F.col("confidence_score") >= F.lit(min_score))
    top = rows.orderBy(
        F.col("filing_date").desc_nulls_last(), F.col("confidence_score").desc(),
        F.col("company_name").asc_nulls_last(), F.col("insider_name").asc_nulls_last(),
        F.col("shares").asc_nulls_last(), F.col("price_per_share").asc_nulls_last()).limit(k)
    return top.select(
        F.col("filing_date").alias("Date"), F.col("company_name").alias("Company"),
        F.col("insider_name").alias("Insider"),
        F.when(is_buy(), F.lit("BUY")).otherwise(F.lit("SELL")).alias("Signal"),
        F.col("shares").alias("Shares"), F.col("price_per_share").alias("Price"),
        exact_product(F.col("shares"), F.col("price_per_share"), 2).alias("Value"),
        F.col("confidence_score").alias("Confidence"),
    )


def company_sentiment(sentiment: DataFrame, k: int = 50) -> DataFrame:
    """Per (company, label): company-days and mean daily confidence.  The label is a
    grouping key, not the latest label, so two of the three label counts are 0."""
    rows = sentiment.where(F.col("avg_confidence").isNotNull())
    g = rows.groupBy(F.col("company_name").alias("Company"),
                     F.col("sentiment").alias("Current_Sentiment")).agg(
        F.count(F.lit(1)).alias("Total_Signals"),
        F.count_if(F.col("sentiment") == BULLISH).alias("Bullish_Count"),
        F.count_if(F.col("sentiment") == NEUTRAL).alias("Neutral_Count"),
        F.count_if(F.col("sentiment") == BEARISH).alias("Bearish_Count"),
        mean_half_up_fraction("avg_confidence").alias("Avg_Conviction"),
    )
    top = g.orderBy(F.col("Total_Signals").desc(), F.col("Company").asc_nulls_last(),
                    F.col("Current_Sentiment").asc_nulls_last()).limit(k)
    return top.select("Company", "Total_Signals", "Bullish_Count", "Neutral_Count",
                      "Bearish_Count", "Current_Sentiment", "Avg_Conviction")


def security_options(trades: DataFrame) -> DataFrame:
    return (trades.where(F.col("security_title").isNotNull())
            .select(F.col("security_title").alias("option")).distinct())


def company_options(trades: DataFrame) -> DataFrame:
    return trades.select(F.col("company_name").alias("option")).distinct()


def sentiment_options(sentiment: DataFrame) -> DataFrame:
    return (sentiment.where(F.col("sentiment").isNotNull())
            .select(F.col("sentiment").alias("option")).distinct())


def score_histogram(trades: DataFrame) -> DataFrame:
    """Trades per confidence band with each band's share of all scored trades."""
    g = (trades.where(F.col("confidence_score").isNotNull())
         .groupBy(score_band().alias("Confidence_Range"))
         .agg(F.count(F.lit(1)).alias("Count")))
    return _share_of_total(g, "Count", "Percentage")


def buy_sell_ratio(trades: DataFrame, min_sides: int = 5) -> DataFrame:
    """Companies with more than ``min_sides`` buys plus sells and their buy share."""
    g = trades.groupBy(F.col("company_name").alias("Company")).agg(
        F.count_if(is_buy()).alias("Total_Buys"), F.count_if(is_sell()).alias("Total_Sells"))
    sides = F.col("Total_Buys") + F.col("Total_Sells")
    return (g.where(sides > min_sides)
            .withColumn("Buy_Percentage", half_up_ratio(F.col("Total_Buys") * 100, sides)))


def monthly_trend(trades: DataFrame) -> DataFrame:
    """Per calendar month of filing: trades, buys, sells, mean confidence."""
    month = utc_month_start("filing_date")
    return (trades.where(F.col("filing_date").isNotNull())
            .groupBy(month.alias("Month")).agg(
                F.count(F.lit(1)).alias("Total_Transactions"),
                F.count_if(is_buy()).alias("Buys"), F.count_if(is_sell()).alias("Sells"),
                mean_half_up_whole("confidence_score").alias("Avg_Conviction")))


def last_update(trades: DataFrame) -> DataFrame:
    return trades.agg(F.lit("Last Dashboard Refresh").alias("metric"),
                      F.max("filing_date").alias("value"))


def data_freshness(trades: DataFrame, as_of) -> DataFrame:
    return trades.agg(
        F.lit("Data Age (Days)").alias("metric"),
        F.datediff(F.lit(as_of).cast("date"), F.max("filing_date")).alias("value"))


def layer_record_counts(holdings: DataFrame, trades: DataFrame, sentiment: DataFrame) -> DataFrame:
    parts = [(holdings, "Total Holdings"), (trades, "Total Transactions"), (sentiment, "Total Sentiments")]
    frames = [df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("metric"), "value")
              for df, name in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
