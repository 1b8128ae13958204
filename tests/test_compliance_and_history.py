"""Short-swing profits, signal backtests, risk scores, portfolio overlap and the stored KPI history, on filings made up for the tests."""

import time
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import product
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from formwatch.operators import compliance, positions, securities, views
from formwatch.operators.kpi_history import kpi_history
from formwatch.params import RunParams
from formwatch.plans.refresh import replace_nights
from formwatch.sources.schemas import TRADE_COLUMNS, TRADE_SCHEMA


def trade(**values):
    row = dict(cik="0000000001", company_name="ACME", filing_date=date(2024, 6, 10), insider_name="DOE JOHN", security_title="Common",
               transaction_date=date(2024, 6, 9), shares=100, price_per_share=2.5, transaction_code="P", acquired_disposed="A",
               shares_after_transaction=500.0, confidence_score=80)
    return tuple({**row, **values}[c] for c in TRADE_COLUMNS)


def six_months_on(day: date) -> date:
    year, month = (day.year, day.month + 6) if day.month <= 6 else (day.year + 1, day.month - 6)
    return next(date(year, month, d) for d in range(day.day, 0, -1) if d <= ((date(year + month // 12, month % 12 + 1, 1)) - timedelta(days=1)).day)


def matched_share_by_share(trades):
    """The rule restated for single shares: each takes the cheapest share that fits."""
    profits = {}
    for name in {t["insider_name"].strip().upper() for t in trades}:
        of = [t for t in trades if t["insider_name"].strip().upper() == name]
        one = {code: [(t["price_per_share"], t["transaction_date"]) for t in of if t["transaction_code"] == code for _ in range(t["shares"])] for code in "PS"}
        open_shares = sorted(one["P"])
        for price, day in sorted(one["S"], key=lambda s: (-s[0], s[1])):
            fit = next((p for p in open_shares if p[0] < price and max(day, p[1]) < six_months_on(min(day, p[1]))), None)
            if fit:
                open_shares.remove(fit)
                n, total = profits.get(name, (0, 0.0))
                profits[name] = n + 1, total + price - fit[0]
    return profits


def test_short_swing_profits_match_share_by_share(spark):
    random = Random(3)
    days = [date(2023, 2, 28), date(2023, 8, 27), date(2023, 8, 28), date(2023, 8, 31), date(2024, 2, 28), date(2024, 2, 29), date(2024, 12, 1)]
    rows = [dict(insider_name=random.choice(["Doe", "doe ", "Roe", "Poe"]), transaction_date=random.choice(days), shares=random.randint(1, 5),
                 price_per_share=random.choice([1.0, 2.0, 2.5, 4.0]), transaction_code=random.choice("PPSSA")) for _ in range(120)]
    odd = [trade(insider_name=None), trade(security_title=None), trade(transaction_date=None), trade(shares=0), trade(price_per_share=None), trade(insider_name=" ")]
    got = {r["insider_key"]: (int(r["matched_shares"]), round(r["profit"], 6)) for r in compliance.short_swing_profits(
        spark.createDataFrame([trade(**r) for r in rows] + odd, TRADE_SCHEMA)).collect()}
    assert got == {k: (n, round(p, 6)) for k, (n, p) in matched_share_by_share(rows).items()} and len(got) == 3


def test_an_insider_with_very_many_trades_is_matched_in_seconds(spark):
    # Each day has a sale, and a purchase that only fits sales of the half year around it.
    one_day = F.expr("date_add(date'1900-01-01', cast(id div 2 as int))")
    trades = spark.range(60_000).select(
        F.lit("1").alias("cik"), F.lit("ACME").alias("company_name"), F.lit(None).cast("date").alias("filing_date"), F.lit("DOE").alias("insider_name"),
        F.lit("Common").alias("security_title"), one_day.alias("transaction_date"), F.lit(2).cast("bigint").alias("shares"),
        F.expr("if(id % 2 = 0, 1.0D, 2.0D)").alias("price_per_share"), F.expr("if(id % 2 = 0, 'P', 'S')").alias("transaction_code"))
    began = time.monotonic()
    assert [(int(r["matched_shares"]), r["profit"]) for r in compliance.short_swing_profits(trades).collect()] == [(60_000, 60_000.0)]
    assert time.monotonic() - began < 60


def test_signals_are_priced_within_the_horizon_on_each_side(spark):
    def priced(day, price, **of):
        return trade(transaction_date=day, price_per_share=price, confidence_score=None, **of)

    filed = date(2024, 6, 10)
    quotes = [priced(filed - timedelta(90), 2.0), priced(filed + timedelta(90), 3.0), priced(filed + timedelta(91), 9.0),
              priced(filed - timedelta(91), 1.0, cik="2"), priced(filed + timedelta(1), 1.0, cik="2"),
              priced(filed, 4.0, cik="3"), priced(filed, 4.0, cik=None), priced(filed + timedelta(5), 5.0, cik=None)]
    unpriced = dict(price_per_share=None, filing_date=filed)
    signals = [trade(**unpriced), trade(**unpriced), trade(**unpriced, security_title=" common "),  # one security, spelled twice
               trade(**unpriced, cik="2"), trade(**unpriced, cik="3"),  # no entry price, no exit price
               trade(**unpriced, cik=None), trade(**unpriced, security_title=None), trade(**unpriced, security_title=" "),
               trade(**unpriced, acquired_disposed=None), trade(**{**unpriced, "filing_date": None}), trade(**unpriced, confidence_score=10)]
    got = securities.signal_backtest(spark.createDataFrame(quotes + signals, TRADE_SCHEMA), date(2024, 12, 31)).drop("signal_strength").collect()
    assert [tuple(r) for r in got] == [(date(2024, 6, 30), "BUY", 8, 3, 3, 0, 50.0)]
    assert securities.signal_backtest(spark.createDataFrame([], TRADE_SCHEMA), date(2024, 12, 31)).count() == 0


def test_portfolio_overlap_compares_all_holders_block_by_block(spark):
    random = Random(5)
    values = {(f"2024-0{q}-30", f"h{h:02d}", f"ISSUE{i}"): float(random.choice([1, 1, 2, 5])) for q in (6, 9) for h in range(25) for i in random.sample(range(9), 3)}
    values["2024-06-30", "alone", "OTHERS"] = 1.0
    lines = spark.createDataFrame([(q, h, f"{i}10"[:9], v) for (q, h, i), v in values.items()], "q string, cik string, cusip string, market_value double").selectExpr(
        "cast(q as date) quarter_date", "cik", "cusip", "market_value", "1L shares_amount", "'SH' shares_type", "'COM' security_class")
    expected = {}
    for quarter, one in {k[:2] for k in values}:
        held = {h: {i: v for (q, k, i), v in values.items() if (q, k) == (quarter, h)} for h in {k[1] for k in values if k[0] == quarter}}
        share = {h: {i: v / sum(p.values()) for i, v in p.items()} for h, p in held.items()}
        best = min((-round(sum(min(w, share[h][i]) for i, w in share[one].items() if i in share[h]), 6), h, len(share[one].keys() & share[h].keys())) for h in share if h != one)
        if best[0] < 0:
            expected[quarter, one] = (best[1], -best[0], best[2])
    for size in (4, 2000):
        found = positions.portfolio_overlap(lines, size)
        assert {(str(r[0]), r[1]): tuple(r[2:]) for r in found.collect()} == expected and len(expected) == 50
    # Positions aren't joined with each other: the pairs of a popular issuer's holders would be too many.
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()


def test_risk_scores_rise_with_each_sign_and_ids_are_stable(spark):
    rows = [trade(), trade(), trade(acquired_disposed="D"), trade(acquired_disposed="D", shares_after_transaction=0.0, filing_date=date(2024, 9, 1), price_per_share=1e6),
            trade(insider_name="ROE", cik="2"), trade(insider_name="ROE"), tuple([None] * len(TRADE_COLUMNS))]
    df = spark.createDataFrame(rows, TRADE_SCHEMA)
    got = compliance.risk_indicators(df).collect()
    assert len({r["transaction_id"] for r in got}) == len(rows)
    assert Counter(got) == Counter(compliance.risk_indicators(df.repartition(5)).collect())
    assert sorted((r["insider_type"], r["risk_category"]) for r in got) == sorted(
        [("SINGLE_COMPANY", "LOW")] * 2 + [("SINGLE_COMPANY", "MEDIUM"), ("SINGLE_COMPANY", "HIGH"), ("UNKNOWN", "LOW")] + [("MULTI_COMPANY", "LOW")] * 2)
    assert max(r["risk_score"] for r in got) == 100 and min(r["risk_score"] for r in got) == 0


def test_each_night_equals_the_summary_of_what_was_known(spark, tmp_path):
    params = RunParams(lookback_days=5)
    first, last = date(2024, 2, 27), date(2024, 3, 9)
    start = datetime(2024, 2, 20, 6, tzinfo=timezone.utc)
    rows = [(*trade(company_name=c, insider_name=i, confidence_score=40 + 7 * k, filing_date=date(2024, 2, 20) + timedelta(days=5 * k % 13)),
             start + timedelta(days=3 * k % 14, microseconds=k % 2)) for k, (c, i) in enumerate(product("ABC", ["X", "Y", None]))]
    trades = spark.createDataFrame(rows, StructType([*TRADE_SCHEMA.fields, StructField("ingest_time", TimestampType())]))
    got = Counter(map(tuple, kpi_history(trades, first, last, params).collect()))
    expected = Counter()
    for n in range((last - first).days + 1):
        night = first + timedelta(days=n)
        run = datetime(night.year, night.month, night.day, 6, tzinfo=timezone.utc)
        known = spark.createDataFrame([r for r in rows if r[-1] <= run], trades.schema)
        expected.update(map(tuple, views.kpi_summary(views.scope(known, RunParams(as_of=night, lookback_days=5)), night).collect()))
    assert got == expected and len(got) == 4 * 12

    def night_rows(first, last, value):
        days = [(first + timedelta(days=n)).isoformat() for n in range((last - first).days + 1)]
        return spark.createDataFrame([(d, "m", value, "e") for d in days], "metric_date string, metric_name string, metric_value string, environment string")

    path = str(tmp_path / "history")
    replace_nights(night_rows(first, last, "1"), path, first, last)
    again = replace_nights(night_rows(date(2024, 3, 1), date(2024, 3, 2), "2"), path, date(2024, 3, 1), date(2024, 3, 2))
    assert [r["metric_value"] for r in again.collect()] == ["2", "2"]
    assert Counter(r["metric_value"] for r in spark.read.parquet(path).collect()) == {"1": 10, "2": 2}
