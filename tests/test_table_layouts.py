"""Jobs give the same rows for a table in one file and in a folder of part files, and extreme values."""

import os

import pytest
from formwatch.functions.parsing import parse_decimal, parse_whole
from formwatch.functions.rounding import mean_half_up_fraction, scaled_sum
from formwatch.operators import identity, quality
from formwatch.params import RunParams
from formwatch.plans import jobs
from pyspark.sql import functions as F


def rows(df):
    return sorted(map(repr, df.collect()))


STREAMS = ["incremental_trade_ingest", "trade_signal_stream", "streaming_daily_sentiment", "streaming_task_states"]


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    base, out = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), tmp_path_factory.mktemp("tables")
    for name in ("insider_filings", "task_events"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return base, str(out)


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_single_files_and_folders(spark, folder_tables, name):
    single, parts = (rows(getattr(jobs, name)(spark, base)) for base in folder_tables)
    assert single == parts and single


def test_stream_with_an_empty_scope_is_empty(spark, folder_tables):
    assert jobs.streaming_daily_sentiment(spark, folder_tables[1], RunParams(min_score=1000)).count() == 0


def test_a_chain_of_300_ids_is_one_group(spark):
    links = spark.range(300).select(F.explode(F.array("id", F.col("id") + 1)).alias("n"), "id").select(
        F.format_string("%04d", "id").alias("cik"), F.format_string("name %d", "n").alias("name"))
    groups = identity.company_identity_groups(links, links.select("cik")).select("group_id", "group_size").distinct()
    assert [tuple(r) for r in groups.collect()] == [("0000", 300)]


def test_numbers_are_read_as_they_stand(spark):
    df = spark.createDataFrame([("9007199254740993",), ("12\n",), ("-3.7",), (".5",), ("1e3",), ("1e30",)], "t string")
    got = df.select(parse_whole("t"), parse_decimal("t").isNull()).collect()
    assert [tuple(r) for r in got] == [(9007199254740993, False), (None, True), (-3, False), (0, False),
                                       (1000, False), (None, False)]


def test_one_extreme_value_does_not_fail_a_sum(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 2.125), ("b", 2.125)], "k string, v double")
    got = df.groupBy("k").agg(mean_half_up_fraction("v"), scaled_sum("v", 1, 2)).orderBy("k").collect()
    assert [tuple(r) for r in got] == [("a", 5e29, 1e30), ("b", 2.13, 4.25)]


def test_unreadable_file_is_a_failed_check(spark, tmp_path):
    (tmp_path / "broken.parquet").write_text("not a Parquet file, made up for the test")
    row = quality.check_table_exists(spark, "broken", lambda: spark.read.schema("a int").parquet(
        str(tmp_path / "broken.parquet"))).first()
    assert row["status"] == "FAIL"
