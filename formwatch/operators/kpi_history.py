"""The headline indicators of every night of a range, as that night's run would have published them.

A trade counts from the first run after its arrival until it is older than the lookback, so it
stands for a stretch of nights.  Stretches become +1 and -1 events, whose running sums are the
indicators: one pass over the trades, however many nights there are."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.functions.dates import MICROS_PER_DAY
from formwatch.functions.rounding import half_up_ratio, plain_decimal_text
from formwatch.operators.views import KPI_METRICS, score_filter
from formwatch.params import RunParams

RUN_HOUR = 6  # UTC
ROWS, COMPANIES, INSIDERS, SCORES = "rows", "companies", "insiders", "scores"


def _changes(stretches: DataFrame, measure: str, weight: str) -> DataFrame:
    """measure, night and delta: ``weight`` comes with a stretch's first night and goes after its last."""
    return stretches.select(F.lit(measure).alias("measure"), F.explode(F.array(
        F.struct(F.col("first").alias("night"), F.expr(weight).cast("bigint").alias("delta")),
        F.struct(F.date_add("last", 1).alias("night"), (-F.expr(weight)).cast("bigint").alias("delta")))).alias("c")).select("measure", "c.*")


def _distinct_stretches(known: DataFrame, name: str) -> DataFrame:
    """Stretches of nights on which a name has any trade, without overlaps."""
    by_start = known.where(F.col(name).isNotNull()).groupBy(name, "first").agg(F.max("last").alias("last"))
    before = Window.partitionBy(name).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("last").over(before)
    return by_start.withColumn("covered", covered).withColumn("first", F.greatest("first", F.date_add("covered", 1))).where("first <= last")


def kpi_history(trades: DataFrame, first: date, last: date, params: RunParams) -> DataFrame:
    """Four text rows for each night from ``first`` to ``last``; ``trades`` carry their ingest_time."""
    run = F.ceil((F.unix_micros("ingest_time") - RUN_HOUR * MICROS_PER_DAY // 24) / F.lit(MICROS_PER_DAY)).cast("int")
    known = (score_filter(trades, params.min_score).where("filing_date is not null and ingest_time is not null")
             .select("company_name", "insider_name", "confidence_score",
                     F.greatest(F.date_from_unix_date(run), F.lit(first)).alias("first"),
                     F.least(F.date_add("filing_date", params.lookback_days), F.lit(last)).alias("last"))
             .where("first <= last"))
    totals = known.groupBy("first", "last").agg(F.count("*").alias("n"), F.sum("confidence_score").alias("score"))
    nights = trades.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("night"))
    measures = F.explode(F.array(*map(F.lit, (ROWS, COMPANIES, INSIDERS, SCORES)))).alias("measure")
    changes = (nights.select(measures, "night", F.lit(0).cast("bigint").alias("delta"))
               .unionByName(_changes(totals, ROWS, "n")).unionByName(_changes(totals, SCORES, "score"))
               .unionByName(_changes(_distinct_stretches(known, "company_name"), COMPANIES, "1"))
               .unionByName(_changes(_distinct_stretches(known, "insider_name"), INSIDERS, "1"))
               .groupBy("measure", "night").agg(F.sum("delta").alias("delta")))
    value = F.sum("delta").over(Window.partitionBy("measure").orderBy("night"))
    nightly = changes.withColumn("value", value).where(F.col("night") <= F.lit(last)).groupBy("night").agg(
        *(F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in (ROWS, COMPANIES, INSIDERS, SCORES)))
    texts = [F.col(ROWS).cast("string"), F.col(COMPANIES).cast("string"), F.col(INSIDERS).cast("string"),
             plain_decimal_text(half_up_ratio(SCORES, ROWS))]
    wide = nightly.select(F.col("night").cast("string").alias("metric_date"), *(t.alias(m) for t, m in zip(texts, KPI_METRICS)))
    return wide.unpivot("metric_date", KPI_METRICS, "metric_name", "metric_value").withColumn("environment", F.lit(params.environment))
