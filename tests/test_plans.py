"""Physical plan shapes that matter at scale."""

import contextlib
import io
import re

import pytest

from formwatch.operators import views
from formwatch.params import RunParams
from formwatch.plans import jobs, stages


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


SCOPE_JOBS = ["company_summary", "high_activity_insiders", "scored_transactions", "insider_sentiment",
              "security_conviction", "kpi_summary", "trade_signals", "insider_positions",
              "ranked_positions", "rolling_activity", "insider_cluster_buying"]
# The first cluster days look back on 30 more days of buys.
SCAN_FROM = {"insider_cluster_buying": "2023-12-02"}


@pytest.mark.parametrize("name", SCOPE_JOBS)
def test_lookback_bound_reaches_the_scan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert f"GreaterThanOrEqual(filing_date,{SCAN_FROM.get(name, '2024-01-01')})" in text


@pytest.mark.parametrize("name", SCOPE_JOBS + ["null_rate_check", "contract_check", "monthly_trend"])
def test_scan_reads_only_needed_columns(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    for schema in re.findall(r"ReadSchema: struct<(.*)>", text):
        assert "source_file" not in schema and "ingest_time" not in schema


@pytest.mark.parametrize("name", ["kpi_summary", "contract_check", "null_rate_check", "null_key_check",
                                  "business_rule_check"])
def test_many_metrics_one_scan_per_table(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    tables = 2 if name == "business_rule_check" else 1
    assert scans(text) == tables


def test_schema_only_checks_scan_nothing(spark, sf0001):
    assert scans(plan(jobs.required_columns_check(spark, sf0001))) == 0


@pytest.mark.parametrize("name", ["company_summary", "insider_sentiment", "insider_positions",
                                  "security_conviction", "daily_timeline", "buy_sell_ratio"])
def test_partial_aggregation_before_shuffle(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    tree = text.split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    exchange = max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert any(line.startswith("HashAggregate") for line in lines[exchange + 1:])


def test_per_company_top_k_is_limited_before_the_shuffle(spark, sf0001):
    tree = plan(jobs.ranked_positions(spark, sf0001)).split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    window_exchange = next(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert any(line.startswith("WindowGroupLimit") for line in lines[window_exchange + 1:])


ALL_JOBS = ["company_summary", "kpi_summary", "ranked_positions", "rolling_activity",
            "insider_institution_convergence", "insider_cluster_buying", "layer_consistency_check",
            "orphan_keys", "run_summary", "run_task_timeline", "watermark_advance", "stale_sources",
            "top_institutions", "sentiment_distribution", "score_histogram", "dedup_facts",
            "filing_delays", "late_arrivals", "incremental_trade_ingest"]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_cartesian_products(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize("name", [n for n in ALL_JOBS if n != "insider_institution_convergence"])
def test_no_python_in_the_plan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_name_normalization_runs_after_aggregation(spark, sf0001):
    tree = plan(jobs.insider_institution_convergence(spark, sf0001)).split("\n\n")[0]
    lines = [line.strip(" +-:") for line in tree.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("ArrowEvalPython"):
            assert any(x.startswith("HashAggregate") for x in lines[i + 1:])


@pytest.mark.parametrize("name", ["run_mode_filter", "daily_timeline", "top_company_activity"])
def test_both_date_bounds_reach_the_scan(spark, sf0001, name):
    text = plan(getattr(jobs, name)(spark, sf0001))
    assert "GreaterThanOrEqual(filing_date,2024-" in text and "LessThanOrEqual(filing_date,2024-12-31)" in text


def test_signals_and_prices_meet_in_one_pass(spark, sf0001):
    text = plan(jobs.signal_backtest(spark, sf0001))
    tree = text.split("\n\n")[0]
    assert scans(text) == 2 and "Join" not in tree and tree.count("Window") == 1


def test_checks_group_trades_by_company_once(spark, sf0001):
    trades, params = jobs.trades(spark, sf0001), RunParams()
    suite = stages.quality_suite(spark, trades, stages.publish_gold_views(spark, trades, params), views.scope(trades, params))
    assert {r["status"] for r in suite.collect()} == {"PASS"}
    ran = suite._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("FileScan parquet") == 3  # the trades table, its companies, the headline metrics
