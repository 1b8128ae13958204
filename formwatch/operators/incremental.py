"""Incremental processing: bookmarks, upserts and range repairs.

Bookmarks (``load_marks``) hold, per (source, target) pair, the last processed date and
ingest timestamp.  They are tiny, one row per pair, and never grow with the data, which
is what makes it safe to broadcast them against a fact table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwatch.functions.dates import utc_date
from formwatch.sources.schemas import LOAD_MARK_SCHEMA, TRADE_COLUMNS
from formwatch.sources.sinks import replace_partitions

PAIR = ["source_table", "target_table"]
MARK_COLUMNS = LOAD_MARK_SCHEMA.fieldNames()
FULL_START = date(2020, 1, 1)

# Business key of a trade used by the upsert merge.
TRADE_KEY = ["cik", "insider_name", "security_title", "transaction_date", "transaction_code",
             "acquired_disposed"]


def run_mode_range(mode: str, as_of: date, days: int = 7, full_start: date = FULL_START) -> tuple[date, date]:
    """Filing-date range a run processes: full history, ``days`` back, or one day back."""
    from datetime import timedelta
    if mode == "full":
        return full_start, as_of
    if mode == "incremental":
        return as_of - timedelta(days=days), as_of
    return as_of - timedelta(days=1), as_of


def run_mode_filter(trades: DataFrame, mode: str, as_of: date, days: int = 7,
                    full_start: date = FULL_START, col: str = "filing_date") -> DataFrame:
    start, end = run_mode_range(mode, as_of, days, full_start)
    return trades.where(F.col(col).between(F.lit(start), F.lit(end)))


def current_marks(marks: DataFrame) -> DataFrame:
    """The current bookmark of each pair: its row with the latest updated_at (ties:
    greater last_processed_timestamp)."""
    latest = F.max_by(F.struct(*MARK_COLUMNS), F.struct("updated_at", "last_processed_timestamp"))
    return marks.groupBy(*PAIR).agg(latest.alias("m")).select("m.*")


def watermark_advance(marks: DataFrame, arrivals: dict[str, DataFrame], now) -> DataFrame:
    """New bookmarks for every pair.

    ``arrivals`` maps a source table name to its rows (with ``ingest_time``).  Pairs fed
    by one of them advance to the greatest ingest_time that arrived after their mark,
    with the number of such rows; other pairs keep their row.  The
    bookmarks are one row per pair, and the arrivals are reduced by a partial aggregation."""
    cur = current_marks(marks)
    # The oldest mark of each source as a literal, so that the scan skips what all pairs have seen.
    oldest = {r["source_table"]: r["oldest"] for r in cur.groupBy("source_table").agg(
        F.when(F.count("last_processed_timestamp") == F.count("*"), F.min("last_processed_timestamp")).alias("oldest")).collect()}
    feeds = None
    for source, rows in arrivals.items():
        if oldest.get(source) is not None:
            rows = rows.where(F.col("ingest_time") > F.lit(oldest[source]))
        part = rows.select(F.lit(source).alias("source_table"), "ingest_time")
        feeds = part if feeds is None else feeds.unionByName(part)
    old = cur.select(*PAIR, F.col("last_processed_timestamp").alias("old_ts"))
    fresh = (feeds.join(old, "source_table")
             .where(F.col("old_ts").isNull() | (F.col("ingest_time") > F.col("old_ts")))
             .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.max("ingest_time").alias("max_ts")))
    fed = F.col("source_table").isin(*arrivals.keys())
    joined = cur.join(fresh, PAIR, "left")
    has_new = F.col("n").isNotNull()
    new_ts = F.greatest(F.col("last_processed_timestamp"), F.col("max_ts"))
    return joined.select(
        *PAIR,
        F.when(fed & has_new, utc_date(new_ts)).otherwise(F.col("last_processed_date")).alias("last_processed_date"),
        F.when(fed & has_new, new_ts).otherwise(F.col("last_processed_timestamp")).alias("last_processed_timestamp"),
        F.when(fed, F.coalesce(F.col("n"), F.lit(0))).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
        F.when(fed, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def stale_sources(marks: DataFrame, as_of: date, expected: DataFrame | None = None) -> DataFrame:
    """Pairs whose current mark is missing ('no mark') or dated before ``as_of``
    ('behind').  ``expected`` lists pairs that must have a mark; by default every
    pair of ``marks``."""
    cur = current_marks(marks).select(*PAIR, "last_processed_date")
    pairs = cur.select(*PAIR)
    if expected is not None:
        pairs = pairs.unionByName(expected.select(*PAIR)).distinct()
    joined = pairs.join(cur, PAIR, "left")
    d = F.col("last_processed_date")
    reason = F.when(d.isNull(), F.lit("no mark")).when(d < F.lit(as_of), F.lit("behind"))
    return (joined.select(*PAIR, d.alias("last_processed_date"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reduce_batch(batch: DataFrame, keys: list[str] = TRADE_KEY, order_col: str = "ingest_time",
                 columns: list[str] = TRADE_COLUMNS) -> DataFrame:
    """One row per key: the latest by ``order_col``, ties broken by the greatest row
    comparing ``columns`` in order with NULL lowest.  Grouping matches NULL keys."""
    best = F.max(F.struct(order_col, *columns))
    return batch.groupBy(*[F.col(k).alias(f"__k_{k}") for k in keys]).agg(best.alias("b")).select(
        *[F.col(f"b.{c}").alias(c) for c in columns])


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, batch_reduced: DataFrame, keys: list[str] = TRADE_KEY) -> DataFrame:
    """Target rows whose key matches no batch row (their repeats kept) plus the batch.
    Keys match NULL-safely and exactly.  Running it again with the same batch gives the
    same rows."""
    kept = target.join(batch_reduced, null_safe_on(target, batch_reduced, keys), "left_anti")
    return kept.unionByName(batch_reduced)


MONTH = "transaction_month"


def with_key_month(df: DataFrame) -> DataFrame:
    """Add the month of the transaction date, which is part of the business key: rows with equal
    keys share it.  Rows without a date have none."""
    return df.withColumn(MONTH, F.date_format("transaction_date", "'m'yyyyMM"))


def write_by_key_month(df: DataFrame, path: str) -> str:
    return replace_partitions(with_key_month(df).hint("rebalance", MONTH), path, MONTH)


def merge_by_key_month(batch: DataFrame, path: str) -> str:
    """Merge a batch (with ``ingest_time``) into trades stored by ``write_by_key_month``.

    Only months that the batch has keys in are read and written again; the others keep their
    files.  The merged rows are checkpointed first, since they replace what they are read from."""
    from formwatch.session import checkpoint_root

    spark = batch.sparkSession
    checkpoint_root(spark)
    reduced = with_key_month(reduce_batch(batch)).checkpoint()
    months = {r[0] for r in reduced.select(MONTH).distinct().collect()}
    touched = F.col(MONTH).isin([m for m in months if m]) | (F.col(MONTH).isNull() if None in months else F.lit(False))
    existing = spark.read.schema(reduced.schema).parquet(path).where(touched)
    merged = upsert(existing.select(*TRADE_COLUMNS), reduced.select(*TRADE_COLUMNS))
    return write_by_key_month(merged.checkpoint(), path)


def repair_range(existing: DataFrame, rebuilt: DataFrame, start: date, end: date,
                 col: str = "filing_date") -> DataFrame:
    """Existing rows outside [start, end] (or undated) plus rebuilt rows inside it."""
    d = F.col(col)
    outside = existing.where(d.isNull() | ~d.between(F.lit(start), F.lit(end)))
    inside = rebuilt.where(d.between(F.lit(start), F.lit(end)))
    return outside.unionByName(inside)


def deduplicate(df: DataFrame, keys: list[str] | None = None, order_by: list[Column] | None = None) -> DataFrame:
    """Drop exact repeats (all columns, NULL equal to NULL), or keep one row per key:
    the greatest by ``order_by`` (default: the greatest whole row)."""
    if not keys:
        return df.distinct()
    order = order_by or [F.col(c) for c in df.columns]
    best = F.max(F.struct(*order, *[F.col(c).alias(f"__v_{c}") for c in df.columns]))
    return df.groupBy(*keys).agg(best.alias("b")).select(*[F.col(f"b.__v_{c}").alias(c) for c in df.columns])


def sample_rows(df: DataFrame, fraction: float, columns: list[str] | None = None, seed: int = 0) -> DataFrame:
    """A stable sample: a row is kept when a 64-bit hash of its values falls below
    ``fraction``.  Exact copies are kept or dropped together, on every run and
    partitioning; ``fraction`` 1.0 keeps everything."""
    if fraction >= 1.0:
        return df
    cols = columns or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Map the signed hash to [0, 1): take the low 53 bits.
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)
    return df.where(u < F.lit(float(fraction)))


def load_after_mark(spark, batch_raw: DataFrame, silver_path: str, marks_path: str, source: str,
                    target: str, old_ts, old_date, now) -> DataFrame:
    """Append the cleaned batch to silver, then append and return the new bookmark.

    The batch's raw row count, greatest ingest_time and cleaned row count are observed
    while the append runs, so no extra pass is needed; the bookmark is written only
    after the append has committed."""
    from pyspark.sql import Observation

    from formwatch.sources.silver import silver_trades

    raw_obs, clean_obs = Observation("raw_batch"), Observation("clean_batch")
    observed_raw = batch_raw.observe(raw_obs, F.max("ingest_time").alias("max_ts"),
                                     F.max(utc_date("ingest_time")).alias("max_date"))
    cleaned = silver_trades(observed_raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    cleaned.write.mode("append").parquet(silver_path)
    raw_metrics, rows = raw_obs.get, clean_obs.get.get("rows", 0)
    new_ts, new_date = raw_metrics.get("max_ts"), raw_metrics.get("max_date")
    if new_ts is None or (old_ts is not None and new_ts <= old_ts):
        new_ts, new_date = old_ts, old_date
    mark = spark.createDataFrame([(source, target, new_date, new_ts, rows, now)], LOAD_MARK_SCHEMA)
    mark.write.mode("append").parquet(marks_path)
    return spark.read.schema(LOAD_MARK_SCHEMA).parquet(marks_path)


def _months(start: date, end: date) -> list[tuple[int, int]]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def repair_partitions(spark, table_path: str, existing: DataFrame, rebuilt: DataFrame,
                      start: date, end: date, col: str = "filing_date") -> str:
    """Rebuild [start, end] of a table partitioned by year and month of ``col``.

    Only the months overlapping the range are rewritten (dynamic partition overwrite);
    their rows outside the range are kept.  The replacement rows are checkpointed first
    so the write does not read the folder it overwrites.  If a rewritten month would end
    up empty, dynamic overwrite would keep its old files, so the whole table is written
    to a new folder instead, whose path is returned."""
    from formwatch.session import checkpoint_root
    from formwatch.sources import sinks

    months = _months(start, end)
    in_months = None
    for y, m in months:
        c = (F.col("year") == y) & (F.col("month") == m)
        in_months = c if in_months is None else in_months | c
    d = F.col(col)
    keep = existing.where(in_months & ~d.between(F.lit(start), F.lit(end))).drop("year", "month")
    fresh = rebuilt.where(d.between(F.lit(start), F.lit(end)))
    checkpoint_root(spark)
    replacement = keep.unionByName(fresh).checkpoint()
    present = {(r["y"], r["m"]) for r in replacement.select(F.year(col).alias("y"), F.month(col).alias("m"))
               .distinct().collect()}
    existing_months = {(r["year"], r["month"]) for r in existing.where(in_months)
                       .select("year", "month").distinct().collect()}
    if existing_months - present:
        outside = existing.where(d.isNull() | ~d.between(F.lit(start), F.lit(end))).drop("year", "month")
        new_path = table_path.rstrip("/") + "_repaired"
        return sinks.write_calendar_partitioned(outside.unionByName(fresh), new_path, col, "month")
    return sinks.write_calendar_partitioned(replacement, table_path, col, "month")


def incremental_extract(source_rows: DataFrame, marks: DataFrame, source: str, target: str,
                        col: str = "ingest_time") -> DataFrame:
    """Rows of ``source_rows`` newer than the current bookmark of (source, target); all
    rows when the pair has no mark or a NULL mark.

    The mark is one row.  When the bound should also prune
    files and row groups, read the mark first and filter with a literal instead (as
    ``plans.jobs.watermark_incremental_load`` does)."""
    mark = (current_marks(marks)
            .where((F.col("source_table") == source) & (F.col("target_table") == target))
            .select(F.col("source_table").alias("__pair"), F.col("last_processed_timestamp").alias("__mark")))
    rows = source_rows.withColumn("__pair", F.lit(source))
    joined = rows.join(mark, "__pair", "left_outer")
    return (joined.where(F.col("__mark").isNull() | (F.col(col) > F.col("__mark")))
            .drop("__pair", "__mark"))
