"""Tables that last between loads: bronze, silver trades, sentiment, and a run taken up again.

The filings are rows made up for the tests."""

from collections import Counter
from datetime import date, datetime, timezone

import pytest
from formwatch.operators import history, views
from formwatch.params import RunParams
from formwatch.plans import jobs, refresh, withdrawal
from formwatch.plans.runs import TASKS
from formwatch.sources import bronze, validation
from formwatch.sources.schemas import RAW_INSIDER_SCHEMA
from formwatch.sources.silver import silver_trades
from test_plans import plan

PARAMS = RunParams(as_of=date(2024, 12, 31))


def filing(day: int, company="ACME", filed="2024-06-10", side="A", score="80", cik="0000000001", shares="100", price="2.5", traded="2024-06-09"):
    """A raw insider row that arrived on the given day of July 2024, in the raw column order."""
    return (cik, company, filed, "DOE JOHN", "Common", traded, shares, price, "P", side, "500", score, "file.csv",
            datetime(2024, 7, day, 12, 0, 0, 123456, tzinfo=timezone.utc))


def raw(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_INSIDER_SCHEMA)


def rows(df):
    return Counter(map(tuple, df.collect()))


DAYS = [
    [filing(1), filing(1, filed="2024-05-01"), filing(1, company="OLD", filed="2023-01-01")],
    [filing(2, side="D"), filing(2, side="D"), filing(2, company="NEW"), filing(2, score="10"), filing(2, cik=None)],
    [filing(3, company="LOW", score="1")],
    [filing(4, filed="2024-05-01", side="X")],
]


def test_each_load_takes_only_new_rows_and_the_table_equals_a_full_build(spark, tmp_path):
    arrived, changes = [], []
    for day in DAYS:
        arrived += day
        feed = raw(spark, *arrived)
        changes.append(rows(refresh.load_new_trades(feed, str(tmp_path), PARAMS)))
        full = silver_trades(feed)
        assert rows(refresh.stored_trades(spark, str(tmp_path))) == rows(full)
        assert rows(refresh.stored_sentiment(spark, str(tmp_path))) == rows(views.insider_sentiment(views.scope(full, PARAMS)))
        assert refresh.load_new_trades(feed, str(tmp_path), PARAMS).count() == 0  # nothing new
    assert changes[1] == Counter([("ACME", date(2024, 6, 10), "REVISED", 1, "BULLISH", 3, "BEARISH"),
                                  ("NEW", date(2024, 6, 10), "NEW", None, None, 1, "BULLISH")])
    assert changes[2] == Counter()
    assert changes[3] == Counter([("ACME", date(2024, 5, 1), "REVISED", 1, "BULLISH", 2, "BULLISH")])


@pytest.mark.parametrize("broken_at", ["sentiment_counts", "gold/insider_sentiment", "sentiment_changes"])
def test_a_load_that_broke_off_is_run_again(spark, tmp_path, monkeypatch, broken_at):
    first, both = raw(spark, *DAYS[0]), raw(spark, *DAYS[0], *DAYS[1])
    refresh.load_new_trades(first, str(tmp_path), PARAMS)
    write = refresh.replace_partitions

    def breaking(df, path, *by):
        write(df, path, *by)
        if broken_at in path:
            raise OSError("made up for the test")

    monkeypatch.setattr(refresh, "replace_partitions", breaking)
    with pytest.raises(OSError):
        refresh.load_new_trades(both, str(tmp_path), PARAMS)
    monkeypatch.undo()
    changed = refresh.load_new_trades(both, str(tmp_path), PARAMS)
    assert {(r["company_name"], r["previous_total"], r["total_transactions"]) for r in changed.collect()} == {("ACME", 1, 3), ("NEW", None, 1)}
    assert rows(refresh.stored_trades(spark, str(tmp_path))) == rows(silver_trades(both))
    assert rows(refresh.stored_sentiment(spark, str(tmp_path))) == rows(views.insider_sentiment(views.scope(silver_trades(both), PARAMS)))


def test_loads_leave_other_months_alone(spark, tmp_path):
    refresh.load_new_trades(raw(spark, *DAYS[0]), str(tmp_path), PARAMS)
    may = sorted(str(p) for p in tmp_path.glob("gold/insider_sentiment/filing_month=2024-05/*.parquet"))
    refresh.load_new_trades(raw(spark, *DAYS[0], *DAYS[1]), str(tmp_path), PARAMS)
    assert may and may == sorted(str(p) for p in tmp_path.glob("gold/insider_sentiment/filing_month=2024-05/*.parquet"))


def test_bronze_keeps_values_and_earlier_loads(spark, tmp_path):
    feed = raw(spark, filing(1, company=" é ", shares=""), filing(1, company=None), filing(1), filing(1))
    first, second = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 2, tzinfo=timezone.utc)
    table = f"{tmp_path}/insider"
    one = bronze.land(feed, table, first)
    assert rows(one.drop("ingest_time")) == rows(feed.drop("ingest_time"))
    bronze.land(feed.limit(1), table, second)
    bronze.land(feed.limit(1), table, second)  # the same load once more
    assert Counter(r["ingest_time"].day for r in bronze.read_bronze(spark, table).collect()) == {1: 4, 2: 1}
    assert one.columns == feed.columns


def test_reasons_for_quarantine(spark):
    cases = {
        "fine": (filing(1), []), "no score": (filing(2, score=None), []), "no id": (filing(3, cik=None), ["null_check"]),
        "score": (filing(4, score="101"), ["business_rule_validation"]), "side": (filing(5, side="a"), ["business_rule_validation"]),
        "text": (filing(6, score="n/a"), ["type_validation"]), "empty": (filing(7, price=""), ["type_validation"]),
        "date": (filing(8, traded="2024-02-30"), ["type_validation"]),
        "all": (filing(9, company=None, side=None, shares="1,000"), ["business_rule_validation", "null_check", "type_validation"]),
    }
    got = validation.with_reasons(raw(spark, *(row for row, _ in cases.values()))).collect()
    assert {r["ingest_time"].day: r["reasons"] for r in got} == {row[-1].day: reasons for row, reasons in cases.values()}
    copies = validation.with_reasons(raw(spark, *[filing(1, cik=None)] * 4)).collect()
    assert Counter(tuple(r["reasons"]) for r in copies) == {("null_check",): 1, ("duplicate_detection", "null_check"): 3}


def test_a_failed_run_is_repaired(spark, sf0001, tmp_path):
    run = jobs.daily_run(spark, sf0001, root=str(tmp_path))
    run.read = lambda path: spark.read.parquet(f"{path}-unreadable")
    assert run.run().first()["status"] == "FAILED"
    silver = {p: p.stat().st_mtime_ns for p in tmp_path.glob("silver/trades/*.parquet")}
    assert run.repair(read=spark.read.parquet).first()["status"] == "SUCCESS"
    assert {p: p.stat().st_mtime_ns for p in tmp_path.glob("silver/trades/*.parquet")} == silver  # silver didn't run again
    got = {(r["task_name"], r["attempt"]): (r["status"], r["run_status"]) for r in run.attempts().collect()}
    assert got == {("silver", 1): ("SUCCESS", "FAILED"), ("gold", 1): ("FAILED", "FAILED"), **{(t, 1): ("SKIPPED", "FAILED") for t in TASKS[2:]},
                   **{(t, 2): ("SUCCESS", "SUCCESS") for t in TASKS[1:]}}
    repairs = spark.read.parquet(f"{tmp_path}/audit/repairs").collect()
    assert {(r["original_task_name"], r["repair_status"]) for r in repairs} == {(t, "COMPLETED") for t in TASKS[1:]}
    run_row = history.current_runs(spark.read.parquet(f"{tmp_path}/audit/pipeline_runs")).first()
    assert (run_row["status"], run_row["successful_tasks"]) == ("SUCCESS", 4) and run_row["end_time"] is not None
    assert run.repair().first()["status"] == "SUCCESS" and len(run.attempts().collect()) == 7  # nothing left to repair


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, tmp_path):
    def named(name, *of):
        return [(*row[:12], name, row[13]) for row in of]

    good = named("good.csv", filing(1), filing(1, side="D"), filing(2, company="KEPT", cik="2"))
    bad = named("bad.csv", filing(1), filing(3, filed="2024-08-01"), filing(3, filed=None), filing(3, company="GONE", score="1"))
    everything, root, clean = raw(spark, *good, *bad), str(tmp_path / "a"), str(tmp_path / "b")
    files = spark.createDataFrame([("bad.csv",)], "source_file string")

    def tables(folder):
        return {t: rows(spark.read.parquet(f"{folder}/{t}")) for t in ("silver/trades", "silver/dim_companies", "silver/dim_insiders", "gold/insider_sentiment")}

    withdrawal.load_trades(raw(spark, *good), clean, PARAMS)
    withdrawal.load_trades(everything, root, PARAMS)
    assert tables(root) != tables(clean)
    assert rows(withdrawal.withdraw_files(files, root, PARAMS)) == Counter([
        ("ACME", date(2024, 6, 10), 3, "BULLISH", 2, "NEUTRAL"), ("ACME", date(2024, 8, 1), 1, "BULLISH", 0, None)])
    assert tables(root) == tables(clean)
    assert withdrawal.withdraw_files(files, root, PARAMS).count() == 0
    withdrawal.load_trades(everything, root, PARAMS)
    assert tables(root) == tables(clean) and spark.read.parquet(f"{root}/audit/repairs").count() == 1


def test_a_short_list_of_faulty_files_shuffles_no_trades(spark, tmp_path, monkeypatch):
    frame, planned = type(spark.range(0)), []
    write, checkpoint = frame.write.fget, frame.checkpoint

    def seen(df):
        if "shares" in df.columns:
            planned.append(plan(df))
        return df

    monkeypatch.setattr(frame, "write", property(lambda df: write(seen(df))))
    monkeypatch.setattr(frame, "checkpoint", lambda df: checkpoint(seen(df)))
    of_file = [(*filing(day)[:12], name, filing(day)[13]) for day, name in enumerate(["good.csv", "bad.csv", "bad.csv", None], 1)]
    everything, root = raw(spark, *of_file), str(tmp_path)
    withdrawal.load_trades(everything, root, PARAMS)
    # Named twice, unknown or NULL, a file takes no other trades with it.
    files = spark.createDataFrame([("bad.csv",), ("bad.csv",), ("unknown.csv",), (None,)], "source_file string")
    assert rows(withdrawal.withdraw_files(files, root, PARAMS)) == Counter([("ACME", date(2024, 6, 10), 4, "BULLISH", 2, "BULLISH")])
    withdrawal.load_trades(everything, root, PARAMS)
    assert Counter(r["source_file"] for r in spark.read.parquet(f"{root}/silver/trades").collect()) == Counter(["good.csv", None])
    assert len(planned) == 4 and not any("SortMergeJoin" in p or "hashpartitioning(source_file" in p for p in planned)
