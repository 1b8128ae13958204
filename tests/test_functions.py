"""Column functions on small rows made up for these tests, including malformed values."""

from datetime import date

from pyspark.sql import functions as F

from formwatch.functions.labels import name_key, score_band, sentiment_label, signal_strength
from formwatch.functions.parsing import parse_decimal, parse_iso_date, parse_whole
from formwatch.functions.rounding import (exact_product, half_up_ratio, mean_half_up_fraction,
                                          mean_half_up_whole, plain_decimal_text)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_iso_dates_parse_only_exact_real_days(spark):
    values = ["2024-03-05", "2024/03/05", "20240305", "", None, "2023-02-30", "2043-01-09", " 2024-03-05"]
    assert _one(spark, values, parse_iso_date) == [
        date(2024, 3, 5), None, None, None, None, None, date(2043, 1, 9), None]


def test_decimal_text_rejects_formatted_numbers(spark):
    values = ["1200.0", "1.5e+08", "-3", ".5", "1,200", "$12.50", "N/A", "", "-", " 12", "1.5d", "Infinity"]
    assert _one(spark, values, parse_decimal) == [1200.0, 1.5e8, -3.0, 0.5, None, None, None, None, None,
                                                  None, None, None]


def test_whole_numbers_truncate_toward_zero(spark):
    assert _one(spark, ["87.9", "-3.7", "101", "1e30", "n/a"], lambda c: parse_whole(c, "int")) == [
        87, -3, 101, None, None]


def test_half_up_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3), (5, 0), (None, 4)], "n bigint, d bigint")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()]
    assert got == [0.13, -0.13, 0.67, None, None]


def test_means_are_exact(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 1.01), ("b", None, None)], "k string, s int, p double")
    rows = {r["k"]: r for r in df.groupBy("k").agg(mean_half_up_whole("s").alias("ms"),
                                                   mean_half_up_fraction("p").alias("mp")).collect()}
    assert rows["a"]["ms"] == 1.5 and rows["a"]["mp"] == 1.01
    assert rows["b"]["ms"] is None and rows["b"]["mp"] is None


def test_product_rounds_the_decimal_value(spark):
    df = spark.createDataFrame([(68175, 206.8558), (None, 1.0), (3, None)], "s bigint, p double")
    assert [r[0] for r in df.select(exact_product("s", "p")).collect()] == [14102394.17, None, None]


def test_plain_decimal_text(spark):
    assert _one(spark, [66.33, 65.5, 70.0, 1234.5, None, 3.0e7], plain_decimal_text, "v double") == [
        "66.33", "65.5", "70.0", "1234.5", None, "30000000.0"]


def test_labels(spark):
    assert _one(spark, [80, 79, 60, 59, None], signal_strength, "v int") == [
        "STRONG", "MODERATE", "MODERATE", "WEAK", "WEAK"]
    assert _one(spark, [150, 80, 60, 40, 39, -1], score_band, "v int") == [
        "80-100 (Strong)", "80-100 (Strong)", "60-79 (Moderate)", "40-59 (Weak)",
        "0-39 (Very Weak)", "0-39 (Very Weak)"]
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1)], "b long, s long")
    assert [r[0] for r in df.select(sentiment_label("b", "s")).collect()] == ["BULLISH", "BEARISH", "NEUTRAL"]


def test_name_key_folds_case_space_and_unicode_forms(spark):
    # A made-up company name, written composed, decomposed and re-spaced.
    composed, decomposed = "Néxrix Energy", "Néxrix Energy"
    got = _one(spark, [composed, decomposed, "  nÉxrix   energy ", "", None], name_key)
    assert got[0] == got[1] == got[2] == "NÉXRIX ENERGY"
    assert got[3] is None and got[4] is None
