"""Jobs whose result is approximate, learned, or not a single SQL statement: checked
against brute force, error bounds, held-out accuracy or round trips."""

import math
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from formwatch.operators import incremental
from formwatch.plans import jobs
from formwatch.sources.schemas import TRADE_COLUMNS


def test_approx_distinct_insiders_within_bounds(spark, sf001):
    exact = {r["company_name"]: r for r in jobs.company_summary(spark, sf001).collect()}
    approx = {r["company_name"]: r for r in jobs.approx_company_summary(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    within = 0
    for name, e in exact.items():
        a = approx[name]
        assert (a["total_transactions"], a["total_buys"], a["total_sells"]) == (
            e["total_transactions"], e["total_buys"], e["total_sells"])
        n = e["num_insiders"]
        assert (a["approx_insiders"] >= 1) if n >= 1 else (a["approx_insiders"] == 0)
        within += abs(a["approx_insiders"] - n) <= math.ceil(0.05 * n)
    assert within >= 0.95 * len(exact)


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    trades = jobs.trades(spark, sf001).where(F.col("confidence_score").isNotNull()).toPandas()
    got = jobs.confidence_score_quantiles(spark, sf001).toPandas().set_index("company_name")
    for name, grp in trades.groupby("company_name"):
        scores = grp["confidence_score"].to_numpy()
        n = len(scores)
        row = got.loc[name]
        assert row["n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[col]
            assert v in set(scores)
            # Some value v' equal to v has a rank within the allowed error.
            below, at_most = (scores < v).sum(), (scores <= v).sum()
            lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
            assert at_most >= lo and below <= hi


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("c", a)), find(("n", b))
        if ra != rb:
            parent[ra] = rb
    return find


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_identity_groups_match_union_find(spark, folder, request):
    base = request.getfixturevalue(folder)
    t, h = jobs.trades(spark, base), jobs.holdings(spark, base)
    pairs = [(r[0], r[1]) for r in t.select("cik", "company_name").union(h.select("cik", "company_name"))
             .where(F.col("cik").isNotNull() & F.col("company_name").isNotNull()).distinct().collect()]
    ciks = {r[0] for r in t.select("cik").union(h.select("cik")).where(F.col("cik").isNotNull()).collect()}
    find = _components(pairs)
    members, names = defaultdict(set), defaultdict(set)
    for c in ciks:
        members[find(("c", c))].add(c)
    for c, n in pairs:
        names[find(("c", c))].add(n)
    got = {r["cik"]: r for r in jobs.company_identity_groups(spark, base).collect()}
    assert set(got) == ciks
    for c in ciks:
        root = find(("c", c))
        assert got[c]["group_id"] == min(members[root])
        assert got[c]["group_size"] == len(members[root])
        assert got[c]["names"] == len(names[root])


def test_identity_groups_join_chains(spark):
    # Made-up ids and names forming the chain A - X - B - Y - C, plus a lone id D.
    edges = spark.createDataFrame([("A", "X"), ("B", "X"), ("B", "Y"), ("C", "Y")], "cik string, name string")
    ids = spark.createDataFrame([("A",), ("B",), ("C",), ("D",)], "cik string")
    from formwatch.operators.identity import company_identity_groups
    got = {r["cik"]: (r["group_id"], r["group_size"], r["names"])
           for r in company_identity_groups(edges, ids).collect()}
    assert got == {"A": ("A", 3, 2), "B": ("A", 3, 2), "C": ("A", 3, 2), "D": ("D", 1, 0)}


def test_classifier_beats_majority_on_holdout(spark, sf001):
    scored = jobs.signal_strength_classifier(spark, sf001).toPandas()
    labeled = jobs.trades(spark, sf001).where(F.col("confidence_score").isNotNull())
    assert set(scored["predicted_label"]) <= {"STRONG", "MODERATE", "WEAK"}
    accuracy = (scored["label"] == scored["predicted_label"]).mean()
    from formwatch.operators.classifier import holdout_flag, labeled_trades
    train = labeled_trades(labeled).where(~holdout_flag(labeled)).groupBy("label").count().toPandas()
    majority = train.sort_values("count", ascending=False)["label"].iloc[0]
    baseline = (scored["label"] == majority).mean()
    assert accuracy >= baseline + 0.03
    holdout = labeled.where(holdout_flag(labeled)).count()
    assert len(scored) == holdout


def test_training_parts_stay_small_in_a_large_table(spark):
    from formwatch.operators import classifier
    parts = classifier.spread(spark.range(0, 20_000, 1, 2), 20_000, rows_per_task=500).rdd.glom().map(len).collect()
    assert len(parts) == 40 and max(parts) <= 600 and sum(parts) == 20_000


def test_sample_is_stable_and_keeps_copies_together(spark, sf001):
    trades = jobs.trades(spark, sf001)
    total = trades.count()
    for fraction in (0.1, 0.5):
        kept = incremental.sample_rows(trades, fraction)
        assert abs(kept.count() / total - fraction) <= 0.02
        again = incremental.sample_rows(trades.repartition(7), fraction)
        assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, again.collect()))
        counts = trades.groupBy(*TRADE_COLUMNS).count()
        kept_counts = kept.groupBy(*TRADE_COLUMNS).count().withColumnRenamed("count", "k")
        joined = counts.join(kept_counts, [counts[c].eqNullSafe(kept_counts[c]) for c in TRADE_COLUMNS])
        assert joined.where(F.col("count") != F.col("k")).count() == 0
    assert incremental.sample_rows(trades, 1.0).count() == total


def test_surrogate_ids_are_stable_and_distinct(spark, sf0001, odd_dir):
    a = jobs.insider_dimension_build(spark, sf0001).toPandas()
    b = jobs.insider_dimension_build(spark, odd_dir).toPandas()
    both = pd.concat([a, b])
    assert both.groupby("insider_name")["insider_id"].nunique().max() == 1
    assert both.groupby("insider_id")["insider_name"].nunique().max() == 1
    inst = jobs.institution_dimension_build(spark, odd_dir).toPandas()
    assert inst["cik"].is_unique and inst["institution_id"].is_unique
    holders = jobs.holdings(spark, odd_dir).where(F.col("cik").isNotNull()).groupBy("cik").agg(
        F.min("company_name").alias("m")).toPandas().set_index("cik")["m"]
    for r in inst.itertuples():
        assert r.company_name == holders[r.cik]


def test_quality_suite_rows_and_history(spark, sf001):
    suite = {(r["table_name"], r["check_name"]): r["status"]
             for r in jobs.quality_check_suite(spark, sf001).collect()}
    assert suite == {
        ("silver_fact_insider_transactions", "table_exists"): "PASS",
        ("silver_fact_insider_transactions", "required_columns"): "PASS",
        ("silver_fact_insider_transactions", "row_count"): "PASS",
        ("silver_fact_insider_transactions", "null_keys"): "PASS",
        ("gold_insider_summary_by_company", "table_exists"): "PASS",
        ("gold_kpi_summary", "table_exists"): "PASS",
        ("gold_insider_summary_by_company", "layer_consistency"): "PASS",
    }
    history = jobs.quality_history(spark, sf001)
    before = jobs.read_table(spark, sf001, "check_results").count()
    assert history.count() == before + 7
    new = history.where(F.col("run_id") == "quality_check_suite")
    assert new.count() == 7
    assert new.agg(F.max(F.length("message"))).first()[0] <= 200
    assert new.where(F.col("check_type").isNotNull()).count() == 0


def test_nightly_run_succeeds_and_logs_every_task(spark, sf0001):
    row = jobs.nightly_run(spark, sf0001).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["status"], r["total_tasks"], r["successful_tasks"], r["failed_task_list"]) == ("SUCCESS", 4, 4, "")


def test_upsert_is_idempotent(spark, sf0001):
    cleaned = jobs.trades(spark, sf0001, keep=("ingest_time",))
    cut = "2024-07-01 00:00:00"
    target = cleaned.where(F.col("ingest_time") <= F.lit(cut).cast("timestamp")).select(*TRADE_COLUMNS)
    batch = incremental.reduce_batch(cleaned.where(F.col("ingest_time") > F.lit(cut).cast("timestamp")))
    once = incremental.upsert(target, batch)
    twice = incremental.upsert(once, batch)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))


def test_incremental_extract_matches_a_literal_bound(spark, sf0001, odd_dir):
    for base in (sf0001, odd_dir):
        raw = jobs.read_table(spark, base, "insider_filings")
        marks = jobs.read_table(spark, base, "load_marks")
        got = incremental.incremental_extract(raw, marks, "bronze.insider_filings", "silver.fact_insider_transactions")
        cur = incremental.current_marks(marks).where(F.col("source_table") == "bronze.insider_filings").first()
        want = raw if cur is None or cur["last_processed_timestamp"] is None else raw.where(
            F.col("ingest_time") > F.lit(cur["last_processed_timestamp"]))
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
        missing = incremental.incremental_extract(raw, marks, "bronze.nothing", "silver.nothing")
        assert missing.count() == raw.count()


def test_misaligned_csv_round_trips_to_the_same_trades(spark, odd_dir):
    import tempfile

    from formwatch.sources.readers import csv_scan
    from formwatch.sources.schemas import RAW_INSIDER_SCHEMA
    from formwatch.sources.silver import silver_trades
    raw = jobs.read_table(spark, odd_dir, "insider_filings")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    (raw.write.option("header", True).option("nullValue", "\\\\N").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = csv_scan(spark, path, RAW_INSIDER_SCHEMA, null_value="\\\\N")
    assert Counter(map(tuple, silver_trades(back).collect())) == Counter(map(tuple, jobs.trades(spark, odd_dir).collect()))


def _built_trades(spark, rows):
    """Trades made up for a test: (company, insider, side, score) plus fixed filler."""
    from datetime import date

    from formwatch.sources.schemas import TRADE_SCHEMA
    return spark.createDataFrame(
        [("0000000001", c, date(2024, 6, 1), i, "Common Stock", date(2024, 5, 30), 10, 1.5, "P", s, 0.0, score)
         for c, i, s, score in rows], TRADE_SCHEMA)


def test_quantiles_on_built_rows_with_odd_scores(spark):
    from formwatch.operators.views import confidence_score_quantiles
    scores = [None, -1, 150, 150, 0, 100, 50, 50, 50, 99] + list(range(0, 100, 3))
    rows = [("Made Up Co", "X", "A", s) for s in scores] + [("Only Nulls Co", "Y", "D", None)]
    got = {r["company_name"]: r for r in confidence_score_quantiles(_built_trades(spark, rows)).collect()}
    assert "Only Nulls Co" not in got
    values = sorted(s for s in scores if s is not None)
    n = len(values)
    row = got["Made Up Co"]
    assert row["n"] == n
    for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
        v = row[col]
        at_most, below = sum(x <= v for x in values), sum(x < v for x in values)
        assert at_most >= q * n - (0.01 * n + 1) and below <= q * n + (0.01 * n + 1)


def test_approx_insiders_on_built_rows(spark):
    from formwatch.operators.views import approx_company_summary
    rows = ([("No Names Co", None, "A", 60)] * 3 + [("One Name Co", "SOLO S", "D", 70)] * 4
            + [("Many Co", f"INSIDER {i}", "A" if i % 2 else "a", 80) for i in range(200)])
    got = {r["company_name"]: r for r in approx_company_summary(_built_trades(spark, rows)).collect()}
    assert got["No Names Co"]["approx_insiders"] == 0
    assert got["One Name Co"]["approx_insiders"] == 1
    assert abs(got["Many Co"]["approx_insiders"] - 200) <= 10
    assert (got["Many Co"]["total_buys"], got["Many Co"]["total_sells"]) == (100, 0)


def test_sample_on_built_rows_keeps_copies_together(spark):
    rows = [("Co", f"P {i}", "A", i % 100) for i in range(300)]
    rows += rows[:50]  # exact copies
    df = _built_trades(spark, rows)
    kept = Counter(map(tuple, incremental.sample_rows(df, 0.5).collect()))
    all_rows = Counter(map(tuple, df.collect()))
    for row, count in kept.items():
        assert count == all_rows[row]
    assert incremental.sample_rows(df, 1.0).count() == df.count()


def test_contracts_on_real_columns_pass_and_fail_as_expected(spark, sf001, odd_dir):
    from formwatch.operators import quality
    for base in (sf001, odd_dir):
        trades = quality.check_contract(jobs.trades(spark, base), "trades", quality.TRADES_CONTRACT)
        got = {r["check_name"]: r["status"] for r in trades.collect()}
        assert got["required_columns"] == "PASS" and got["null_rate_cik"] == "PASS"
        # Out-of-range scores exist in the tables, so the range check and the verdict fail.
        assert got["range_confidence_score"] == "FAIL" and got["contract"] == "FAIL"
        holdings = {r["check_name"]: r for r in quality.check_contract(
            jobs.holdings(spark, base), "holdings", quality.HOLDINGS_CONTRACT).collect()}
        assert holdings["unique_cik_cusip_filing_date"]["status"] == "FAIL"
        failed = sum(r["status"] != "PASS" for n, r in holdings.items() if n != "contract")
        assert holdings["contract"]["actual"] == str(failed)


def test_cluster_buying_matches_brute_force_at_window_edges(spark):
    from datetime import date, timedelta

    from formwatch.operators.views import insider_cluster_buying
    from formwatch.sources.schemas import TRADE_SCHEMA
    d0 = date(2024, 3, 1)
    # Made-up buys: (company, insider, side, days after d0).
    buys = [("Co A", "ANN", "A", 0), ("Co A", "BOB", "A", 10), ("Co A", "CAL", "A", 29),
            ("Co A", "ANN", "A", 30), ("Co A", "BOB", "A", 40), ("Co A", "ANN", "A", 30),
            ("Co A", None, "A", 5), ("Co A", "DEE", "a", 6), ("Co A", "EVE", "D", 7),
            ("Co B", "ANN", "A", 100), ("Co B", "ANN", "A", 129), ("Co B", "ANN", "A", 130)]
    rows = [("0000000001", c, d0 + timedelta(days=k + 2), i, "Common Stock", d0 + timedelta(days=k), 1, 1.0,
             "P", s, 0.0, 70) for c, i, s, k in buys]
    got = {(r["company_name"], r["transaction_date"]): (r["buyers_that_day"], r["active_buyers"], r["is_cluster"])
           for r in insider_cluster_buying(spark.createDataFrame(rows, TRADE_SCHEMA), 30, 3).collect()}
    valid = [(c, i, d0 + timedelta(days=k)) for c, i, s, k in buys if s == "A" and i is not None]
    want = {}
    for c, _, day in valid:
        active = {i for c2, i, d in valid if c2 == c and day - timedelta(days=29) <= d <= day}
        today = {i for c2, i, d in valid if c2 == c and d == day}
        want[(c, day)] = (len(today), len(active), len(active) >= 3)
    assert got == want
