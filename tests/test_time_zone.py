"""Results do not depend on the session time zone."""

import pytest

from formwatch.plans import jobs
from formwatch.plans.reference_sql import statement

from compare import diff, run_duck, same

ZONED = ["monthly_trend", "watermark_advance", "watermark_incremental_load", "task_run_states",
         "error_records", "repair_records", "run_summary", "trade_upsert_merge", "declared_schema_append",
         "late_arrivals"]


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", ZONED)
def test_same_rows_in_another_session_zone(other_zone, sf001, name):
    got = [tuple(r) for r in getattr(jobs, name)(other_zone, sf001).collect()]
    _, want = run_duck(sf001, statement(name))
    assert same(got, want), diff(got, want)
