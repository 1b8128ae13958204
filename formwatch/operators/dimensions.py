"""Dimension tables built from the silver facts.

One row per natural key; where a key has several names (renames, case variants) the
smallest non-NULL name in binary order is kept, which is deterministic on every run.
Surrogate keys are hashes of a NULL-safe encoding of the natural key, so they are
stable across runs and inputs without a sequence or a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.labels import name_key
from formwatch.sources.silver import stamp_load


def surrogate_key(*cols: str | Column) -> Column:
    """SHA-256 of the key parts, each encoded with a NULL marker and its length, so that
    different keys never collide by concatenation."""
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        text = c.cast("string")
        parts.append(F.when(text.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws("|", *parts), 256)


def dim_companies(trades: DataFrame) -> DataFrame:
    """Distinct (cik, company_name) pairs of the traded companies."""
    return trades.select("cik", "company_name").distinct()


def dim_companies_all_sources(trades: DataFrame, holdings: DataFrame, data_date, run_time,
                              dedup: bool = True) -> DataFrame:
    """Companies from both sources: holders in holdings and traded companies in trades.

    With ``dedup`` one row per cik with its smallest non-NULL name; otherwise the bag
    union of pairs with a non-NULL cik."""
    pairs = (trades.select("cik", "company_name")
             .unionByName(holdings.select("cik", "company_name"))
             .where(F.col("cik").isNotNull()))
    if dedup:
        # Spark sorts its input to take the minimum of texts; distinct pairs are few.
        pairs = pairs.distinct().groupBy("cik").agg(F.min("company_name").alias("company_name"))
    return stamp_load(pairs, data_date, run_time)


def dim_insiders(trades: DataFrame) -> DataFrame:
    """Distinct insider names, NULL included."""
    return trades.select("insider_name").distinct()


def dim_insider_companies(trades: DataFrame) -> DataFrame:
    """Each named insider with each company cik they filed for, under a surrogate id
    derived from the name alone."""
    pairs = (trades.where(F.col("insider_name").isNotNull())
             .select("insider_name", F.col("cik").alias("company_cik")).distinct())
    return pairs.select(surrogate_key("insider_name").alias("insider_id"), "insider_name", "company_cik")


def dim_institutions(holdings: DataFrame) -> DataFrame:
    """One row per non-NULL holder cik with its smallest non-NULL name and a surrogate id."""
    g = (holdings.where(F.col("cik").isNotNull()).select("cik", "company_name").distinct()
         .groupBy("cik").agg(F.min("company_name").alias("company_name")))
    return g.select(surrogate_key("cik").alias("institution_id"), "cik", "company_name")


def name_history(filings: DataFrame, as_of) -> DataFrame:
    """cik, company_key, valid_from and valid_to: under which name each id filed in which period.

    A filing day goes by the name with most rows (ties: the smallest).  Names compare by their
    key, so case and spacing open no new period, and a name that comes back does.  Rows are
    reduced to one per id and day before the window, however many a company files."""
    named = filings.where(F.col("cik").isNotNull() & (F.col("filing_date") <= F.lit(as_of)))
    keyed = (named.groupBy("cik", "filing_date", "company_name").agg(F.count("*").alias("n"))
             .withColumn("company_key", name_key("company_name")).where("company_key is not null")
             .groupBy("cik", "filing_date", "company_key").agg(F.sum("n").alias("n")))
    days = keyed.groupBy("cik", "filing_date").agg(F.min(F.struct(-F.col("n"), "company_key"))["company_key"].alias("company_key"))
    in_order = Window.partitionBy("cik").orderBy("filing_date")
    starts = (days.withColumn("before", F.lag("company_key").over(in_order))
              .where(~F.col("company_key").eqNullSafe(F.col("before"))))
    return starts.select("cik", "company_key", F.col("filing_date").alias("valid_from"),
                         F.date_sub(F.lead("filing_date").over(in_order), 1).alias("valid_to"))
