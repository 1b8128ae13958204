"""Properties of the views over generated trades.  All rows are made up for the test:
a few companies and insiders, dirty side codes, NULLs and repeated rows."""

from collections import Counter
from datetime import date, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formwatch.operators import incremental, views
from formwatch.params import RunParams
from formwatch.sources.schemas import TRADE_SCHEMA

COMPANIES = ["Acme Corp", "ACME CORP", "Acme Corp ", "Bolt Ltd", None]
INSIDERS = ["DOE JANE", "Jane Doe", "Roe R.", None]
SIDES = ["A", "D", "a", " D", "X", None]

trade = st.tuples(
    st.sampled_from(["0000000001", "0000000002", "1"]),
    st.sampled_from(COMPANIES),
    st.one_of(st.none(), st.dates(date(2023, 11, 1), date(2025, 2, 1))),
    st.sampled_from(INSIDERS),
    st.sampled_from(["Common Stock", "COMMON STOCK", None]),
    st.one_of(st.none(), st.dates(date(2023, 10, 1), date(2025, 1, 1))),
    st.one_of(st.none(), st.integers(0, 10_000)),
    st.one_of(st.none(), st.decimals(0, 500, places=4).map(float)),
    st.sampled_from(["P", "S", "A", None]),
    st.sampled_from(SIDES),
    st.one_of(st.none(), st.floats(0, 1e6, allow_nan=False)),
    st.one_of(st.none(), st.integers(-5, 150)),
)
batches = st.lists(trade, min_size=0, max_size=40).flatmap(
    lambda rows: st.just(rows + rows[: len(rows) // 4]))  # some exact repeats

PARAMS = RunParams(as_of=date(2024, 12, 31))
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame([r for r in rows if r[1] is not None], TRADE_SCHEMA)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=batches)
def test_side_counts_and_totals_agree(spark, rows):
    scoped = views.scope(frame(spark, rows), PARAMS)
    summary = {r["company_name"]: r for r in views.company_summary(scoped).collect()}
    for r in summary.values():
        assert r["total_buys"] + r["total_sells"] <= r["total_transactions"]
    daily = views.insider_sentiment(scoped).groupBy("company_name").agg(
        F.sum("total_transactions").alias("t"), F.sum("buy_count").alias("b"), F.sum("sell_count").alias("s"))
    for r in daily.collect():
        s = summary[r["company_name"]]
        assert (r["t"], r["b"], r["s"]) == (s["total_transactions"], s["total_buys"], s["total_sells"])
    kpi = {r["metric_name"]: r["metric_value"] for r in views.kpi_summary(scoped, PARAMS.as_of).collect()}
    assert int(kpi["Total Transactions"]) == sum(s["total_transactions"] for s in summary.values())


@SETTINGS
@given(rows=batches)
def test_results_do_not_depend_on_partitioning(spark, rows):
    one = views.scope(frame(spark, rows).coalesce(1), PARAMS)
    many = views.scope(frame(spark, rows).repartition(5), PARAMS)
    for view in (views.company_summary, views.insider_sentiment, views.insider_positions,
                 views.rolling_activity, views.security_conviction):
        assert bag(view(one)) == bag(view(many))
    assert bag(views.ranked_positions(views.insider_positions(one), 2)) == bag(
        views.ranked_positions(views.insider_positions(many), 2))


@SETTINGS
@given(old=batches, new=batches)
def test_upsert_is_idempotent_and_keeps_unmatched_rows(spark, old, new):
    target = frame(spark, old)
    stamped = frame(spark, new).withColumn("ingest_time", F.lit("2025-01-01 00:00:00").cast("timestamp"))
    batch = incremental.reduce_batch(stamped)
    once = incremental.upsert(target, batch)
    assert bag(once) == bag(incremental.upsert(once, batch))
    assert bag(batch) <= bag(once)
    keys = {tuple(r[k] for k in incremental.TRADE_KEY) for r in batch.collect()}
    kept = [tuple(r) for r in target.collect() if tuple(r[k] for k in incremental.TRADE_KEY) not in keys]
    assert Counter(kept) <= bag(once)


@SETTINGS
@given(rows=batches, offset=st.integers(0, 40))
def test_dedup_is_idempotent_and_never_grows(spark, rows, offset):
    df = frame(spark, rows)
    once = incremental.deduplicate(df)
    assert bag(once) == bag(incremental.deduplicate(once))
    assert once.count() <= df.count()
    assert set(bag(once)) == set(bag(df))


@SETTINGS
@given(rows=batches)
def test_rolling_window_matches_brute_force(spark, rows):
    scoped = views.scope(frame(spark, rows), PARAMS)
    got = {(r["company_name"], r["filing_date"]): (r["buys_7d"], r["sells_7d"], r["total_7d"])
           for r in views.rolling_activity(scoped).collect()}
    data = [(r["company_name"], r["filing_date"], r["acquired_disposed"]) for r in scoped.collect()]
    for (company, day), value in got.items():
        window = [s for c, d, s in data if c == company and day - timedelta(days=6) <= d <= day]
        assert value == (window.count("A"), window.count("D"), len(window))
