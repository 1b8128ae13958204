"""Jobs on inputs that are missing or lack a column."""

from formwatch.params import RunParams
from formwatch.plans import jobs, stages
from formwatch.operators import history
from formwatch.plans.runs import DailyRun


def test_checks_on_missing_trades_fail_one_by_one(spark, tmp_path):
    rows = jobs.quality_check_suite(spark, str(tmp_path)).collect()
    assert len(rows) == 7 and {r["status"] for r in rows} == {"FAIL"}


def test_a_view_that_is_not_published_fails_its_check(spark, sf0001):
    trades = jobs.trades(spark, sf0001)
    gold = stages.publish_gold_views(spark, trades, RunParams())
    spark.catalog.dropTempView("kpi_summary")
    rows = stages.quality_suite(spark, trades, gold, jobs.scoped(spark, sf0001)).collect()
    assert [r["table_name"] for r in rows if r["status"] == "FAIL"] == ["gold_kpi_summary"]


def test_schema_check_reports_a_column_the_raw_file_lacks(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/insider_filings.parquet").drop("cik").write.parquet(f"{tmp_path}/insider_filings.parquet")
    raw = jobs.schema_check(spark, str(tmp_path)).where("table_name = 'insider_filings'").first()
    assert raw["status"] == "FAIL" and "cik" in raw["actual"]


def test_nightly_run_logs_a_missing_input_and_its_final_status(spark, tmp_path):
    def missing():
        return spark.read.parquet(f"{tmp_path}/nowhere")

    run = DailyRun(spark, f"{tmp_path}/run", missing, missing, RunParams()).run().first()
    assert (run["status"], run["failed_tasks"], run["skipped_tasks"]) == ("FAILED", 1, 3)
    table = history.current_runs(spark.read.parquet(f"{tmp_path}/run/audit/pipeline_runs")).collect()
    assert [(r["status"], r["failed_tasks"]) for r in table] == [("FAILED", 1)]
    failed = spark.read.parquet(f"{tmp_path}/run/audit/task_events").where("status = 'FAILED'").first()
    assert "Traceback" in failed["stack_trace"]


def test_contract_on_missing_trades_fails_every_check(spark, sf0001, tmp_path):
    names = [r["check_name"] for r in jobs.contract_check(spark, sf0001).collect()]
    got = jobs.contract_check(spark, str(tmp_path)).collect()
    assert [r["check_name"] for r in got] == names and {r["status"] for r in got} == {"FAIL"}
    assert {r["check_name"]: r["actual"] for r in got if r["actual"]} == {"contract": str(len(names) - 1)}
