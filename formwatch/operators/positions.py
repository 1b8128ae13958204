"""Institutional positions by reporting quarter: amendments, changes, overlap and followers.

A position is what one holder (``cik``) reports of one security (``cusip``) for one quarter
(``quarter_date``).  Holders may amend a report, which loads newer lines for some of its
positions.  A holder's stock in an *issuer*, the first six characters of the cusip, is the sum
over the issuer's share classes without notes and options."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.labels import name_key, sentiment_label
from formwatch.functions.rounding import exact_sum
from formwatch.operators.views import _side_counts, score_filter
from formwatch.sources.schemas import HOLDING_COLUMNS

POSITION = ["cik", "cusip", "quarter_date"]
RESOLVED_COLUMNS = ["line_id", "quarter_date", *HOLDING_COLUMNS]

# Lines that are not stock: notes by their kind of amount, options by their class.
NOTES, OPTIONS = ["PRN"], ["CALL", "PUT"]

# Weights in whole steps of this size add up exactly, in any order.
WEIGHT_STEPS = 10**15


def latest_lines(lines: DataFrame) -> DataFrame:
    """Lines of each position's latest load; lines without a cusip or quarter all stay.

    Lines with the same ``line_id`` are copies and count once.  Each position's latest load time
    is found by a partial aggregation and joined back, so a position with very many lines isn't
    gathered in one task."""
    named = F.col("cusip").isNotNull() & F.col("quarter_date").isNotNull()
    latest = lines.where(named).groupBy(*POSITION).agg(F.max("ingest_time").alias("latest"))
    kept = lines.where(named).join(latest, POSITION).where(F.col("ingest_time") == F.col("latest"))
    return kept.select(lines.columns).unionByName(lines.where(~named)).dropDuplicates(["line_id"]).select(RESOLVED_COLUMNS)


def issuer() -> Column:
    return F.substring("cusip", 1, 6)


def stock_positions(resolved: DataFrame) -> DataFrame:
    """cik, quarter_date, issuer, shares and market_value: NULL amounts are skipped, and a sum
    of nothing but NULLs is NULL."""
    other = F.coalesce(F.col("shares_type").isin(NOTES), F.lit(False)) | F.coalesce(F.col("security_class").isin(OPTIONS), F.lit(False))
    return (resolved.where(F.col("cusip").isNotNull() & F.col("quarter_date").isNotNull() & ~other)
            .groupBy("cik", "quarter_date", issuer().alias("issuer"))
            .agg(F.sum(F.col("shares_amount").cast("decimal(20,0)")).cast("decimal(38,0)").alias("shares"),
                 F.coalesce(exact_sum("market_value").cast("double"), F.sum("market_value")).alias("market_value")))


def reported_quarters(resolved: DataFrame) -> DataFrame:
    """cik, quarter_date and the quarters that the holder reported before and after it."""
    per_holder = Window.partitionBy("cik").orderBy("quarter_date")
    return (resolved.where(F.col("cusip").isNotNull() & F.col("quarter_date").isNotNull())
            .select("cik", "quarter_date").distinct()
            .select("cik", "quarter_date", F.lag("quarter_date").over(per_holder).alias("previous_quarter"),
                    F.lead("quarter_date").over(per_holder).alias("next_quarter")))


def position_changes(resolved: DataFrame) -> DataFrame:
    """Every stock position against the holder's previous reported quarter, closed ones included.

    Each position is laid beside two quarters, its own and the next one reported; one grouping
    then brings both sides together, without a full outer join."""
    amounts = F.struct("shares", "market_value")
    quarters = reported_quarters(resolved)
    placed = stock_positions(resolved).join(quarters, ["cik", "quarter_date"])
    now = placed.where("previous_quarter is not null").select(
        "cik", "quarter_date", "issuer", "previous_quarter", F.lit(None).cast("struct<shares:decimal(38,0),market_value:double>").alias("before"),
        amounts.alias("now"))
    before = placed.where("next_quarter is not null").select(
        "cik", F.col("next_quarter").alias("quarter_date"), "issuer", F.col("quarter_date").alias("previous_quarter"),
        amounts.alias("before"), F.lit(None).cast("struct<shares:decimal(38,0),market_value:double>").alias("now"))
    both = now.unionByName(before).groupBy("cik", "quarter_date", "issuer", "previous_quarter").agg(
        F.first("before", ignorenulls=True).alias("before"), F.first("now", ignorenulls=True).alias("now"))

    def amount(side: str, name: str, kind: str) -> Column:
        return F.when(F.col(side).isNull(), F.lit(0).cast(kind)).otherwise(F.col(side)[name])

    change = (F.when(F.col("before").isNull(), "NEW").when(F.col("now").isNull(), "CLOSED")
              .when(F.col("shares") > F.col("previous_shares"), "INCREASED")
              .when(F.col("shares") < F.col("previous_shares"), "DECREASED")
              .when(F.col("shares") == F.col("previous_shares"), "UNCHANGED"))
    return both.withColumns({
        "previous_shares": amount("before", "shares", "decimal(38,0)"), "shares": amount("now", "shares", "decimal(38,0)"),
        "previous_market_value": amount("before", "market_value", "double"), "market_value": amount("now", "market_value", "double"),
    }).select("cik", "quarter_date", "issuer", "previous_quarter", "previous_shares", "shares", "previous_market_value",
              "market_value", change.alias("change"))


def value_attribution(changes: DataFrame) -> DataFrame:
    """Per holder and quarter: how much of the change in value came from prices and how much
    from trading, priced at the quarter's end; a position without a price is unexplained."""
    before, now = F.coalesce("previous_market_value", F.lit(0.0)), F.coalesce("market_value", F.lit(0.0))
    traded = F.coalesce(F.col("change").isin("NEW", "CLOSED"), F.lit(False))
    priced = (F.col("previous_shares").isNotNull() & F.col("shares").isNotNull() & F.col("previous_market_value").isNotNull()
              & F.col("market_value").isNotNull() & (F.col("shares") != 0))
    price = F.col("market_value") / F.col("shares").cast("double")
    parts = changes.select(
        "cik", "quarter_date", "previous_quarter", before.alias("opening_value"),
        F.when(~traded & priced, F.col("previous_shares").cast("double") * price - before).otherwise(0.0).alias("price_effect"),
        F.when(traded, now - before).when(priced, (F.col("shares") - F.col("previous_shares")).cast("double") * price)
        .otherwise(0.0).alias("trading_effect"),
        F.when(~traded & ~priced, now - before).otherwise(0.0).alias("unexplained_effect"), now.alias("closing_value"))
    effects = ["opening_value", "price_effect", "trading_effect", "unexplained_effect", "closing_value"]
    sums = [F.coalesce(F.round(exact_sum(c), 2).cast("double"), F.round(F.sum(c), 2)).alias(c) for c in effects]
    return parts.groupBy("cik", "quarter_date", "previous_quarter").agg(*sums)


def _overlap_matcher():
    # Defined inside a factory so the function ships to Python workers by value and needs no
    # import of this package there.
    def nearest(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Best matches between two blocks of holders of one quarter, or within one block.

        Each holder in turn meets the other block's positions in its issuers, so memory is bounded by
        the two blocks and not by their pairs.  Ciks are in order: the first of equal matches stays."""
        quarter, low, high = key
        rows = rows.sort_values("cik")
        ones, others = rows[rows["block"] == low], rows[rows["block"] == high]
        if ones.empty or others.empty:
            return pd.DataFrame(columns=["quarter_date", "cik", "millionths", "nearest_cik", "shared_issuers"])
        n = len(others)
        issuers, names = pd.factorize(np.concatenate(others["issuers"].to_list()))
        order = np.argsort(issuers, kind="stable")
        holder = np.repeat(np.arange(n), others["issuers"].map(len))[order]
        weight = np.concatenate(others["weights"].to_list())[order]
        holders = np.bincount(issuers)
        starts = np.cumsum(holders) - holders
        looked_up = pd.Index(names).get_indexer(np.concatenate(ones["issuers"].to_list()))
        ends = np.cumsum(ones["issuers"].map(len).to_numpy())

        best_of_one = np.zeros((len(ones), 3), np.int64)  # millionths, position of the match, shared issuers
        best_of_other = np.zeros((n, 3), np.int64)
        for i, (end, weights) in enumerate(zip(ends, ones["weights"])):
            issuer = looked_up[end - len(weights):end]
            weights, issuer = weights[issuer >= 0], issuer[issuer >= 0]
            times = holders[issuer]
            at = np.repeat(starts[issuer] - np.cumsum(times) + times, times) + np.arange(times.sum())
            # Sums stay below 2^53, where doubles are exact.
            shared = np.bincount(holder[at], np.minimum(np.repeat(weights, times), weight[at]), n).astype(np.int64)
            common = np.bincount(holder[at], minlength=n)
            if low == high:
                shared[i] = 0
            millionths = (shared + WEIGHT_STEPS // 2_000_000) // (WEIGHT_STEPS // 1_000_000)
            first = millionths.argmax()
            best_of_one[i] = millionths[first], first, common[first]
            if low != high:
                better = np.flatnonzero(millionths > best_of_other[:, 0])
                best_of_other[better] = np.column_stack([millionths[better], np.full(len(better), i), common[better]])

        def matches(side, best, opposite):
            found = best[:, 0] > 0
            return pd.DataFrame({"quarter_date": quarter, "cik": side["cik"].to_numpy()[found], "millionths": best[found, 0],
                                 "nearest_cik": opposite["cik"].to_numpy()[best[found, 1]], "shared_issuers": best[found, 2]})
        return pd.concat([matches(ones, best_of_one, others), matches(others, best_of_other, ones)])
    return nearest


def portfolio_overlap(resolved: DataFrame, holders_per_block: int = 2000) -> DataFrame:
    """For each holder and quarter the one whose portfolio overlaps most with its own.

    A quarter's holders are dealt into blocks of about ``holders_per_block``, and every two blocks
    meet in a task of their own.  So all pairs are compared, but only the best match of each holder
    leaves a task, and neither a popular issuer nor a quarter with many holders is too large for one."""
    held = stock_positions(resolved).where("market_value > 0 and cik is not null")
    blocks = held.groupBy("quarter_date").agg(F.ceil(F.count_distinct("cik") / holders_per_block).cast("int").alias("blocks"))
    portfolios = held.groupBy("quarter_date", "cik").agg(
        F.collect_list(F.struct("issuer", "market_value")).alias("positions"), F.sum("market_value").alias("total"))
    weights = F.transform("positions", lambda p: F.round(p["market_value"] / F.col("total") * WEIGHT_STEPS).cast("long"))
    dealt = portfolios.join(F.broadcast(blocks), "quarter_date").select(
        "quarter_date", "cik", F.col("positions.issuer").alias("issuers"), weights.alias("weights"),
        F.pmod(F.xxhash64("cik"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("meets"))
    matches = (dealt.groupBy("quarter_date", F.least("block", "meets").alias("low"), F.greatest("block", "meets").alias("high"))
               .applyInPandas(_overlap_matcher(), "quarter_date date, cik string, millionths bigint, nearest_cik string, shared_issuers bigint"))
    best = F.min(F.struct((-F.col("millionths")).alias("order"), "nearest_cik", "shared_issuers")).alias("match")
    return matches.groupBy("quarter_date", "cik").agg(best).select(
        "quarter_date", "cik", "match.nearest_cik", (-F.col("match.order") / 1e6).alias("overlap"), "match.shared_issuers")


def quarter_end(day: Column | str) -> Column:
    return F.last_day(F.add_months(F.trunc(day, "quarter"), 2))


def signal_followup(trades: DataFrame, resolved: DataFrame, reported: DataFrame, min_score: int = 50) -> DataFrame:
    """Per company and quarter: insider sentiment beside its institutional holders then and one
    quarter later.

    A company's issuers are looked up by name in the quarter itself and followed by their
    cusip into the next, so a renamed issuer isn't lost.  Names get their key after a partial
    aggregation.  ``reported`` has the quarters that were reported at all; a quarter whose
    successor is missing is left out."""
    insiders = (score_filter(trades, min_score).where("filing_date is not null")
                .groupBy("company_name", quarter_end("filing_date").alias("quarter_date")).agg(*_side_counts("b", "s"))
                .withColumn("company_key", name_key("company_name")).where("company_key is not null")
                .groupBy("company_key", "quarter_date").agg(F.sum("b").alias("buy_count"), F.sum("s").alias("sell_count")))
    following = reported.select(quarter_end(F.add_months("quarter_date", -3)).alias("quarter_date"), F.col("quarter_date").alias("next_quarter")).where(
        F.col("next_quarter") == quarter_end("next_quarter")).distinct()
    lines = resolved.where("cusip is not null and quarter_date is not null").withColumn("issuer", issuer())
    names = (lines.select("quarter_date", "issuer", "issuer_name").distinct()
             .withColumn("company_key", name_key("issuer_name")).where("company_key is not null")
             .select("quarter_date", "issuer", "company_key").distinct())
    holders = lines.select(F.col("quarter_date").alias("at"), "issuer", "cik").distinct()
    looked_at = names.join(following, "quarter_date").select("company_key", "quarter_date", "issuer", F.explode(F.array(
        F.struct(F.col("quarter_date").alias("at"), F.lit(False).alias("later")),
        F.struct(F.col("next_quarter").alias("at"), F.lit(True).alias("later")))).alias("when"))
    counts = (looked_at.select("company_key", "quarter_date", "issuer", "when.*").join(holders, ["at", "issuer"])
              .select("company_key", "quarter_date", "later", "cik").distinct()
              .groupBy("company_key", "quarter_date").agg(F.count_if(~F.col("later")).alias("holders"), F.count_if("later").alias("next_holders")))
    return insiders.join(counts.where("holders > 0"), ["company_key", "quarter_date"]).select(
        "company_key", "quarter_date", "buy_count", "sell_count", sentiment_label("buy_count", "sell_count").alias("sentiment"),
        "holders", "next_holders")
