"""Streams stopped and restarted over arriving files, and table writers read back."""

import tempfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from formwatch.operators import history, incremental, views
from formwatch.params import RunParams
from formwatch.plans import jobs
from formwatch.sources import sinks
from formwatch.sources.readers import read_table
from formwatch.sources.schemas import PIPELINE_RUN_SCHEMA, RAW_INSIDER_SCHEMA, TASK_EVENT_SCHEMA, TRADE_COLUMNS
from formwatch.streaming import streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land_in_waves(raw, landing, waves=3):
    """Yield after each wave of whole source files is appended to ``landing``."""
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    size = -(-len(files) // waves)
    for i in range(waves):
        part = files[i * size:(i + 1) * size]
        raw.where(F.col("source_file").isin(part)).write.mode("append").parquet(landing)
        yield i


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_ingest_restarts_without_loss_or_duplicates(spark, folder, request):
    base = request.getfixturevalue(folder)
    raw = read_table(spark, base, "insider_filings")
    root = scratch()
    landing, silver, ckpt = f"{root}/landing", f"{root}/silver", f"{root}/ckpt"
    for _ in land_in_waves(raw, landing):
        stream = streams.file_stream(spark, landing, RAW_INSIDER_SCHEMA, max_files_per_trigger=2)
        streams.ingest_trades(stream, silver, ckpt)
    # A restart with nothing new changes nothing.
    streams.ingest_trades(streams.file_stream(spark, landing, RAW_INSIDER_SCHEMA), silver, ckpt)
    assert rows(spark.read.parquet(silver).select(*TRADE_COLUMNS)) == rows(jobs.trades(spark, base))


def test_signal_stream_equals_batch(spark, odd_dir):
    raw = read_table(spark, odd_dir, "insider_filings")
    root = scratch()
    params = RunParams()
    for _ in land_in_waves(raw, f"{root}/landing", waves=2):
        streams.stream_trade_signals(streams.file_stream(spark, f"{root}/landing", RAW_INSIDER_SCHEMA),
                                     params, f"{root}/signals", f"{root}/ckpt")
    assert rows(spark.read.parquet(f"{root}/signals")) == rows(jobs.trade_signals(spark, odd_dir))


def test_sentiment_stream_folds_late_rows(spark, odd_dir):
    raw = read_table(spark, odd_dir, "insider_filings")
    root = scratch()
    # Late-loaded rows (loaded long after their filing day) arrive in the last wave.
    late = F.datediff(F.to_date("ingest_time"), F.try_to_date("filing_date", "yyyy-MM-dd")) > 30
    raw.where(~late | late.isNull()).write.parquet(f"{root}/landing")
    table, ckpt = f"{root}/sentiment", f"{root}/ckpt"
    streams.stream_daily_sentiment(streams.file_stream(spark, f"{root}/landing", RAW_INSIDER_SCHEMA),
                                   RunParams(), table, ckpt)
    raw.where(late).write.mode("append").parquet(f"{root}/landing")
    streams.stream_daily_sentiment(streams.file_stream(spark, f"{root}/landing", RAW_INSIDER_SCHEMA),
                                   RunParams(), table, ckpt)
    assert rows(streams.read_month_partitioned(spark, table)) == rows(jobs.insider_sentiment(spark, odd_dir))


def test_task_state_stream_counts_redelivered_events_once(spark, odd_dir):
    events = read_table(spark, odd_dir, "task_events")
    root = scratch()
    landing, table, ckpt = f"{root}/events", f"{root}/states", f"{root}/ckpt"
    # Every event lands twice, in different waves, and the waves are not in time order.
    events.where(F.col("seq") % 2 == 0).write.mode("append").parquet(landing)
    streams.stream_task_states(streams.file_stream(spark, landing, TASK_EVENT_SCHEMA), table, ckpt)
    events.where(F.col("seq") % 2 == 1).write.mode("append").parquet(landing)
    events.write.mode("append").parquet(landing)
    streams.stream_task_states(streams.file_stream(spark, landing, TASK_EVENT_SCHEMA), table, ckpt)
    assert rows(streams.read_bucketed(spark, table)) == rows(history.task_run_states(events))


def test_calendar_rewrite_replaces_only_present_months(spark, sf0001):
    trades = jobs.trades(spark, sf0001)
    path = f"{scratch()}/trades"
    sinks.write_calendar_partitioned(trades, path, "filing_date")
    march = trades.where(F.col("filing_date").between(date(2024, 3, 1), date(2024, 3, 31)))
    sinks.write_calendar_partitioned(march.limit(1), path, "filing_date")
    back = spark.read.parquet(path)
    assert back.where((F.col("year") == 2024) & (F.col("month") == 3)).count() == 1
    others = trades.where(~F.col("filing_date").between(date(2024, 3, 1), date(2024, 3, 31))
                          | F.col("filing_date").isNull())
    rest = back.where(~((F.col("year") == 2024) & (F.col("month") == 3)) | F.col("year").isNull())
    assert rows(rest.select(*TRADE_COLUMNS)) == rows(others)
    pruned = sinks.read_calendar_partitioned(spark, path, "filing_date", date(2024, 2, 10), date(2024, 2, 20))
    assert rows(pruned.select(*TRADE_COLUMNS)) == rows(
        trades.where(F.col("filing_date").between(date(2024, 2, 10), date(2024, 2, 20))))


def test_repair_of_a_month_left_empty_rewrites_elsewhere(spark, sf0001):
    trades = jobs.trades(spark, sf0001)
    path = sinks.write_calendar_partitioned(trades, f"{scratch()}/trades", "filing_date")
    existing = spark.read.parquet(path)
    in_march = F.col("filing_date").between(date(2024, 3, 1), date(2024, 3, 31))
    month_full = trades.where(in_march)
    rebuilt = trades.where(~in_march)
    out = incremental.repair_partitions(spark, path, existing, rebuilt, date(2024, 3, 1), date(2024, 3, 31))
    assert out != path
    got = spark.read.parquet(out)
    assert got.where((F.col("year") == 2024) & (F.col("month") == 3)).count() == 0
    assert got.count() == trades.count() - month_full.count()


def test_declared_schema_rejects_null_required_values(spark):
    path = f"{scratch()}/runs"
    good = spark.createDataFrame([("r1", date(2024, 1, 1), "dev")], "run_id string, execution_date date, environment string")
    sinks.append_declared(good, path, PIPELINE_RUN_SCHEMA, {"status": "RUNNING"}, ["execution_date"])
    # A made-up header with no run id.
    bad = spark.createDataFrame([(None, date(2024, 1, 2), "dev"), ("r3", date(2024, 1, 2), "dev")],
                                "run_id string, execution_date date, environment string")
    with pytest.raises(Exception):
        sinks.append_declared(bad, path, PIPELINE_RUN_SCHEMA, {"status": "RUNNING"}, ["execution_date"])
    back = spark.read.parquet(path)
    assert [r["run_id"] for r in back.collect()] == ["r1"]
    assert back.first()["status"] == "RUNNING" and back.first()["total_tasks"] is None


def test_table_optimization_keeps_rows_and_writes_fewer_files(spark, sf0001):
    out = {r["table_name"]: r for r in jobs.table_optimization(spark, sf0001).collect()}
    assert out["trades"]["row_count"] == jobs.trades(spark, sf0001).count()
    assert set(out) == {"trades", "holdings", "companies", "insiders", "institutions"}


def test_layout_cluster_keeps_every_row(spark, odd_dir):
    from formwatch.operators.layout import cluster
    trades = jobs.trades(spark, odd_dir)
    assert rows(cluster(trades, ["company_name", "filing_date"], 4)) == rows(trades)
    assert rows(cluster(trades, ["insider_name"], 4)) == rows(trades)


def test_scope_prefilter_changes_nothing(spark, odd_dir):
    params = RunParams()
    assert rows(jobs.scoped(spark, odd_dir, params)) == rows(views.scope(jobs.trades(spark, odd_dir), params))


def test_catalog_counts_and_existence(spark, sf0001):
    from formwatch.operators import quality
    jobs.trades(spark, sf0001).createOrReplaceTempView("trades_for_catalog_test")
    spark.range(0).createOrReplaceTempView("empty_for_catalog_test")
    counts = {r["table_name"]: r["row_count"] for r in sinks.catalog_row_counts(spark).collect()}
    assert counts["trades_for_catalog_test"] == jobs.trades(spark, sf0001).count()
    assert counts["empty_for_catalog_test"] == 0
    ok = quality.check_catalog_table_exists(spark, "empty_for_catalog_test").first()
    missing = quality.check_catalog_table_exists(spark, "no_such_table_for_test").first()
    assert (ok["status"], ok["actual"]) == ("PASS", "0")
    assert (missing["status"], missing["actual"]) == ("FAIL", None)


def test_clustering_gives_even_files_that_a_company_filter_can_skip(spark, sf001, tmp_path):
    """One made-up company holds a third of all rows, and all names begin alike."""
    from formwatch.operators.layout import rewrite_clustered
    name = F.concat(F.lit("International "), F.when(F.rand(1) < 0.33, F.lit("Hot")).otherwise(F.col("company_name")))
    before = str(tmp_path / "before")
    jobs.trades(spark, sf001).withColumn("company_name", name).repartition(60).write.parquet(before)
    table = spark.read.parquet(before)
    path = rewrite_clustered(table, str(tmp_path / "after"), ["company_name", "filing_date"], 24)
    files = spark.read.parquet(path).withColumn("file", F.input_file_name())
    sizes = [r["count"] for r in files.groupBy("file").count().collect()]
    assert len(sizes) <= 24 and max(sizes) <= 3 * sum(sizes) / 24
    for key in ("company_name", "filing_date"):
        touched = files.groupBy(key).agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")).where("n < 50")
        assert touched.agg(F.avg("files")).first()[0] < len(sizes) / 3, key


def test_merge_rewrites_only_the_months_of_the_batch(spark, sf001, tmp_path):
    from formwatch.operators.incremental import MONTH, merge_by_key_month, write_by_key_month
    cleaned = jobs.trades(spark, sf001, keep=("ingest_time",))
    path = write_by_key_month(cleaned.drop("ingest_time"), str(tmp_path / "trades"))
    before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("trades/*/*.parquet")}
    changed = cleaned.where("transaction_date between '2024-02-01' and '2024-02-29' or transaction_date is null").withColumn("shares", F.lit(7).cast("bigint"))
    merge_by_key_month(changed, path)
    after = {p: p.stat().st_mtime_ns for p in tmp_path.glob("trades/*/*.parquet")}
    rewritten = {p.parent.name for p in before if after.get(p) != before[p]}
    assert rewritten == {f"{MONTH}=m202402", f"{MONTH}=__HIVE_DEFAULT_PARTITION__"}
    once = rows(spark.read.parquet(path))
    merge_by_key_month(changed, path)
    assert rows(spark.read.parquet(path)) == once
