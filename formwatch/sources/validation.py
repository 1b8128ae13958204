"""Validation on load: every raw insider row is loaded or quarantined with its reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.functions.labels import BUY_CODE, SELL_CODE
from formwatch.sources.schemas import INSIDER_REALIGNMENT, RAW_INSIDER_SCHEMA, TRADE_SCHEMA
from formwatch.sources.silver import typed_trades

NULL_KEY, BAD_TYPE, BROKEN_RULE, REPEAT = ("null_check", "type_validation", "business_rule_validation",
                                           "duplicate_detection")


def with_reasons(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reasons``, the checks that each one fails, in alphabetical order.

    Rows equal in all columns are counted by a partial aggregation and told apart again by their
    number, so a row that was delivered a million times never gathers in one task."""
    columns = RAW_INSIDER_SCHEMA.fieldNames()
    counted = raw.groupBy(*columns).agg(F.count("*").alias("n"))
    numbered = counted.select(F.struct(*columns).alias("raw"), *columns, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("number"))
    checked = typed_trades(numbered, ("raw", "number"))
    typed = [(source, target) for source, target in INSIDER_REALIGNMENT.items()
             if TRADE_SCHEMA[target].dataType.simpleString() != "string"]
    unread = F.lit(False)
    for source, target in typed:
        unread = unread | (F.col("raw")[source].isNotNull() & F.col(target).isNull())
    side = F.coalesce(F.col("acquired_disposed").isin(BUY_CODE, SELL_CODE), F.lit(False))
    score = F.coalesce(F.col("confidence_score").between(0, 100), F.lit(True))
    reasons = {NULL_KEY: F.col("cik").isNull() | F.col("company_name").isNull(), BAD_TYPE: unread,
               BROKEN_RULE: ~side | ~score, REPEAT: F.col("number") > 1}
    found = F.array_compact(F.array(*(F.when(reasons[r], r) for r in sorted(reasons))))
    return checked.select("raw.*", found.alias("reasons"))
