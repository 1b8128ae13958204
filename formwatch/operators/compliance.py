"""Insider trades that call for a closer look: short-swing profits and risk indicators."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.labels import is_sell, name_key

PURCHASE, SALE = "P", "S"
SWING_MONTHS = 6
GROUP = ["cik", "insider_key", "security_key"]

# Points of a trade's risk score, 100 in all.
SALE_POINTS, STAKE_POINTS, DELAY_POINTS, SIZE_POINTS = 25, 35, 20, 20
FULL_DELAY_DAYS, DUE_DAYS = 30, 2  # a filing is due after two days and earns all points a month later
FULL_VALUE = 10_000_000  # in dollars
RISK_BANDS = [(60, "HIGH"), (30, "MEDIUM")]


def _swing_matcher():
    # Defined inside a factory so the functions ship to Python workers by value and need no
    # import of this package there.
    def matched(purchases: list, sales: list) -> tuple[int, float]:
        """Shares and profit of one stretch; trades are (day, until, price, shares) in order of day.

        The dearest sale takes the cheapest shares first.  Purchases that fit a sale's date lie next to
        each other, and a tree of minima finds the cheapest open one among them in a few steps."""
        n = len(purchases)
        days, untils, prices, left = map(list, zip(*purchases))
        cheapest = sorted(range(n), key=prices.__getitem__)
        tree = [n] * (2 * n)
        for rank, i in enumerate(cheapest):
            tree[n + i] = rank
        for node in range(n - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        total, profit = 0, 0.0
        for day, until, price, wanted in sorted(sales, key=lambda s: (-s[2], s[0])):
            first, end = bisect_right(untils, day), bisect_left(days, until)
            while wanted:
                rank, low, high = n, first + n, end + n
                while low < high:
                    if low & 1:
                        rank, low = min(rank, tree[low]), low + 1
                    if high & 1:
                        high -= 1
                        rank = min(rank, tree[high])
                    low, high = low >> 1, high >> 1
                if rank == n or prices[cheapest[rank]] >= price:
                    break
                i = cheapest[rank]
                taken = min(wanted, left[i])
                wanted, left[i] = wanted - taken, left[i] - taken
                total, profit = total + taken, profit + taken * (price - prices[i])
                if not left[i]:
                    node = n + i
                    tree[node] = n
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return total, profit

    def match_swings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Match stretch by stretch; the rows of one follow each other in order of day."""
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found = []
        for key, trades in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            sides = {PURCHASE: [], SALE: []}
            for *_, code, day, until, price, shares in trades:
                sides[code].append((day, until, price, int(shares)))
            shares, profit = matched(sides[PURCHASE], sides[SALE])
            if shares:
                found.append((*key[:3], str(shares), profit))
            if len(found) == 10_000:
                yield pd.DataFrame(found, columns=[*GROUP, "matched_shares", "profit"])
                found = []
        yield pd.DataFrame(found, columns=[*GROUP, "matched_shares", "profit"])
    return match_swings


def short_swing_profits(facts: DataFrame) -> DataFrame:
    """Per insider and security: shares bought and sold again at a profit within six months (or sold
    and bought back), and that profit.

    Trades of one day, side and price are added up first.  An insider's trades are then split
    wherever six months pass without one, as no match reaches across, and only stretches with both
    purchases and sales are matched, one after the other as they stream through a task.  Blank names
    stand for no one and are left out."""
    usable = facts.where(F.col("transaction_code").isin(PURCHASE, SALE) & F.col("insider_name").isNotNull() & F.col("security_title").isNotNull()
                         & F.col("transaction_date").isNotNull() & (F.col("shares") > 0) & (F.col("price_per_share") > 0))
    moment = [F.col("transaction_code").alias("code"), F.col("transaction_date").alias("day"), F.col("price_per_share").alias("price")]
    shares = F.sum(F.col("shares").cast("decimal(38,0)")).cast("decimal(38,0)").alias("shares")
    trades = (usable.groupBy("cik", "insider_name", "security_title", *moment).agg(shares)
              .withColumns({"insider_key": name_key("insider_name"), "security_key": name_key("security_title")})
              .where("insider_key is not null and security_key is not null")
              .repartition(*GROUP)  # all that follows works within a group
              .groupBy(*GROUP, "code", "day", "price").agg(shares)
              .withColumn("until", F.add_months("day", SWING_MONTHS)))
    in_order = Window.partitionBy(*GROUP).orderBy("day")
    apart = F.coalesce(F.col("day") >= F.lag("until").over(in_order), F.lit(False)).cast("int")
    stretches = trades.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(in_order)).drop("apart")
    whole = Window.partitionBy(*GROUP, "stretch").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    both_sides = stretches.withColumn("sides", F.min("code").over(whole) != F.max("code").over(whole)).where("sides").drop("sides")
    matched = (both_sides.sortWithinPartitions(*GROUP, "stretch", "day")
               .select(*GROUP, "stretch", "code", F.unix_date("day").alias("day"), F.unix_date("until").alias("until"), "price", "shares")
               .mapInPandas(_swing_matcher(), "cik string, insider_key string, security_key string, matched_shares string, profit double"))
    return (matched.groupBy(*GROUP)
            .agg(F.sum(F.col("matched_shares").cast("decimal(38,0)")).cast("decimal(38,0)").alias("matched_shares"), F.sum("profit").alias("profit")))


def risk_indicators(trades: DataFrame) -> DataFrame:
    """Every trade with a risk score from 0 to 100, its category and the kind of insider.

    Points are given for selling, for the part of the insider's stake that the trade moved, for filing
    late and for the amount of money; what is unknown earns none.  The insider kind tells people who
    file for several companies from those of one.  ``transaction_id`` is a digest of the trade's
    values and, as a file may be loaded twice, the number of the copy; it is the same in every run."""
    columns = trades.columns
    known = (trades.where("insider_name is not null").groupBy("insider_name").agg(F.count_distinct("cik").alias("companies"))
             .select("insider_name", F.when(F.col("companies") > 1, "MULTI_COMPANY").otherwise("SINGLE_COMPANY").alias("insider_type")))

    def part(value, full):
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(value, full), F.lit(0.0))))

    moved, after = F.abs("shares").cast("double"), F.greatest("shares_after_transaction", F.lit(0.0))
    stake = F.when(F.col("shares_after_transaction").isNotNull(), F.when(is_sell(), moved + after).otherwise(F.greatest(moved, after)))
    score = (F.when(is_sell(), SALE_POINTS).otherwise(0) + STAKE_POINTS * part(moved, stake)
             + DELAY_POINTS * part(F.datediff("filing_date", "transaction_date") - DUE_DAYS, F.lit(FULL_DELAY_DAYS))
             + SIZE_POINTS * part(moved * F.col("price_per_share"), F.lit(FULL_VALUE)))
    category = F.lit("LOW")
    for least, name in reversed(RISK_BANDS):
        category = F.when(F.col("risk_score") >= least, name).otherwise(category)
    digest = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    # Equal rows are counted, not numbered, so that a row with very many copies isn't gathered in one task.
    copies = trades.groupBy(*columns).agg(F.count("*").alias("copies")).select(
        *columns, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy"))
    return (copies.join(known, "insider_name", "left").withColumn("risk_score", F.round(score, 1))
            .select(F.concat_ws("-", digest, "copy").alias("transaction_id"), "cik", "company_name", "insider_name", "filing_date", "risk_score",
                    category.alias("risk_category"), F.coalesce("insider_type", F.lit("UNKNOWN")).alias("insider_type")))
