"""Shared column expressions: trade sides, signal bands, sentiment and name keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formwatch.functions.text import nfc

# Side codes of a trade: acquired (a buy) and disposed (a sell).  Compared exactly.
BUY_CODE = "A"
SELL_CODE = "D"

# Signal strength bands by confidence score.
STRONG, MODERATE, WEAK = "STRONG", "MODERATE", "WEAK"
STRONG_MIN, MODERATE_MIN = 80, 60

# Sentiment labels of a company-day.
BULLISH, BEARISH, NEUTRAL = "BULLISH", "BEARISH", "NEUTRAL"

# Confidence histogram bands (lower bound, label), highest first.
SCORE_BANDS = [
    (80, "80-100 (Strong)"),
    (60, "60-79 (Moderate)"),
    (40, "40-59 (Weak)"),
]
LOWEST_SCORE_BAND = "0-39 (Very Weak)"


def is_buy(side: str | Column = "acquired_disposed") -> Column:
    side = F.col(side) if isinstance(side, str) else side
    return F.coalesce(side == F.lit(BUY_CODE), F.lit(False))


def is_sell(side: str | Column = "acquired_disposed") -> Column:
    side = F.col(side) if isinstance(side, str) else side
    return F.coalesce(side == F.lit(SELL_CODE), F.lit(False))


def signal_strength(score: str | Column = "confidence_score") -> Column:
    score = F.col(score) if isinstance(score, str) else score
    return (F.when(score >= STRONG_MIN, F.lit(STRONG))
            .when(score >= MODERATE_MIN, F.lit(MODERATE))
            .otherwise(F.lit(WEAK)))


def sentiment_label(buys: str | Column, sells: str | Column) -> Column:
    buys = F.col(buys) if isinstance(buys, str) else buys
    sells = F.col(sells) if isinstance(sells, str) else sells
    return (F.when(buys > sells, F.lit(BULLISH))
            .when(buys < sells, F.lit(BEARISH))
            .otherwise(F.lit(NEUTRAL)))


def score_band(score: str | Column = "confidence_score") -> Column:
    score = F.col(score) if isinstance(score, str) else score
    expr = None
    for low, label in SCORE_BANDS:
        expr = F.when(score >= low, F.lit(label)) if expr is None else expr.when(score >= low, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_SCORE_BAND))


def name_key(name: str | Column) -> Column:
    """Matching key for company names: trimmed, runs of white space collapsed to one
    space, Unicode NFC, upper case.  NULL and blank names give NULL.

    The NFC step runs in Python (Arrow batches), so apply this to distinct names after
    a partial aggregation rather than to every fact row."""
    name = F.col(name) if isinstance(name, str) else name
    spaced = F.trim(F.regexp_replace(name, r"\s+", " "))
    folded = F.upper(nfc(spaced))
    return F.when(folded != F.lit(""), folded)
