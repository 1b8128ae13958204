"""Securities across both filing sources: who issued them, and what their prices did after a signal.

Names are compared by their key.  It is worked out after a partial aggregation, since its
Unicode step runs in Python."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.labels import is_buy, is_sell, name_key, signal_strength
from formwatch.operators.positions import issuer, quarter_end
from formwatch.operators.views import score_filter

CIK_DIGITS = 10


def security_master(trades: DataFrame, lines: DataFrame) -> DataFrame:
    """Per issuer the company id that most of its reported positions belong to.

    A name belongs to the company with most trades under it, so positions that were reported
    under a company's former names count for it too.  ``lines`` are reported positions with cusip
    and issuer_name; those of names that no company traded under count for none."""
    full_cik = F.when(F.length("cik") < CIK_DIGITS, F.lpad("cik", CIK_DIGITS, "0")).otherwise(F.col("cik"))
    owners = (trades.where(F.trim("cik") != "").groupBy(full_cik.alias("cik"), "company_name").agg(F.count("*").alias("n"))
              .withColumn("name", name_key("company_name")).where("name is not null")
              .groupBy("name", "cik").agg(F.sum("n").alias("n"))
              .groupBy("name").agg(F.min(F.struct((-F.col("n")).alias("order"), "cik")).alias("owner")).select("name", "owner.cik"))
    held = (lines.where("cusip is not null").groupBy(issuer().alias("issuer"), "issuer_name").agg(F.count("*").alias("n"))
            .withColumn("name", name_key("issuer_name")))
    shares = held.join(owners, "name", "left").groupBy("issuer", "cik").agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col("cik").isNotNull(), F.struct((-F.col("n")).alias("order"), "cik")))
    return shares.groupBy("issuer").agg(best.alias("best"), F.sum("n").alias("positions"), F.count("cik").alias("candidates")).select(
        "issuer", "best.cik", "positions", F.coalesce(-F.col("best.order"), F.lit(0).cast("bigint")).alias("matched_positions"), "candidates")


def daily_prices(trades: DataFrame) -> DataFrame:
    """cik, title, day and price: the median price of a security's trades on each day it was traded."""
    return (trades.where("price_per_share > 0 and transaction_date is not null and security_title is not null")
            .groupBy("cik", "security_title", F.col("transaction_date").alias("day"), "price_per_share").agg(F.count("*").alias("n"))
            .withColumn("title", name_key("security_title")).where("title is not null")
            .groupBy("cik", "title", "day").agg(F.percentile("price_per_share", 0.5, F.col("n")).alias("price")))


def signal_backtest(trades: DataFrame, as_of: date, horizon: int = 90, min_score: int = 50) -> DataFrame:
    """Per quarter, signal type and strength: how prices moved in the ``horizon`` days after a signal.

    The entry price is the latest one of the ``horizon`` days up to the filing, the exit price the latest
    one of those after it.  Both are found in one ordered pass over each security's priced days and its
    signals, which are counted per filing day first, however often it is traded."""
    side = F.when(is_buy(), "BUY").when(is_sell(), "SELL")
    filed = F.col("filing_date")
    signals = (score_filter(trades, min_score).where(filed <= F.date_sub(F.lit(as_of), horizon))
               .groupBy("cik", "security_title", "filing_date", side.alias("signal_type"), signal_strength().alias("signal_strength"))
               .agg(F.count("*").alias("n")).where("signal_type is not null")
               .select("cik", name_key("security_title").alias("title"), filed.alias("at"), "filing_date", "signal_type", "signal_strength", "n"))
    # A NULL id or title names no security, so its signals find no price.
    quotes = daily_prices(trades).where("cik is not null").select("cik", "title", F.col("day").alias("at"), F.struct("day", "price").alias("quote"))
    in_order = Window.partitionBy("cik", "title").orderBy(F.unix_date("at"))

    def latest(days: int):
        """The last quote up to so many days after the row's own day, that day included."""
        return F.last("quote", ignorenulls=True).over(in_order.rangeBetween(Window.unboundedPreceding, days))

    priced = (quotes.unionByName(signals, allowMissingColumns=True)
              .withColumns({"before": latest(0), "after": latest(horizon)}).where("filing_date is not null")
              .withColumns({"entry": F.when(F.col("before.day") >= F.date_sub(filed, horizon), F.col("before.price")),
                            "exit": F.when(F.col("after.day") > filed, F.col("after.price"))}))

    def count(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0).cast("bigint"))

    change = 100 * (F.col("exit") / F.col("entry") - 1)
    return (priced.groupBy(quarter_end("filing_date").alias("quarter_date"), "signal_type", "signal_strength")
            .agg(F.sum("n").alias("signals"), count("entry is not null and exit is not null").alias("priced_signals"),
                 count("exit > entry").alias("rises"), count("exit < entry").alias("falls"), F.sum(change * F.col("n")).alias("total"))
            .select("quarter_date", "signal_type", "signal_strength", "signals", "priced_signals", "rises", "falls",
                    F.try_divide("total", "priced_signals").alias("avg_return_pct")))
