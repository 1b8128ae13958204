"""Table layout jobs on plain Parquet: compaction, clustering and statistics.

Compaction rebalances rows into partitions of a target size (adaptive execution merges
small shuffle partitions and splits large ones) and rewrites the table to a new
location.  Clustering orders rows by their query keys so Parquet min/max statistics let
a filter on any of the keys skip files and row groups.  For several keys the rows are
ordered along a Z-order curve: each key's values are cut into ranges at whole values from
a sample, and the bits of the ranges' numbers are interleaved.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
ZORDER_BITS = 8  # 256 ranges per key
SAMPLE_ROWS = 20_000


def compact(df: DataFrame, files: int | None = None) -> DataFrame:
    """Rows gathered into ``files`` partitions, or, without a number, rebalanced by
    adaptive execution into partitions of the session's advisory size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``)."""
    return df.repartition(files) if files else df.hint("rebalance")


def files_for(size_bytes: int | None, target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Number of files of about ``target_bytes`` for a table of ``size_bytes``."""
    return max(1, -(-(size_bytes or 0) // target_bytes))


def _boundaries(df: DataFrame, cols: list[str], buckets: int) -> list[list]:
    """Values that cut each column into ``buckets`` ranges with about the same number of rows.

    They come from a sample of about ``SAMPLE_ROWS`` rows, as Spark's own range partitioning does it;
    a value that fills several ranges gives one boundary."""
    fraction = min(1.0, SAMPLE_ROWS / max(df.count(), 1))
    sample = df.select(*cols).sample(fraction, seed=0).collect()
    found = []
    for c in cols:
        values = sorted(r[c] for r in sample if r[c] is not None and r[c] == r[c])
        found.append(sorted({values[i * len(values) // buckets] for i in range(1, buckets)}) if values else [])
    return found


def bucket_of(value: Column, bounds: list, first: int = 0) -> Column:
    """How many of the sorted ``bounds`` are not above the value, found by halving them."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(value < F.lit(bounds[middle]), bucket_of(value, bounds[:middle], first)).otherwise(
        bucket_of(value, bounds[middle + 1:], first + middle + 1))


def zorder_value(df: DataFrame, cols: list[str], bits: int = ZORDER_BITS) -> DataFrame:
    """Add ``__z``: the interleaved bits of the range that each key's value falls into (NULL: the first)."""
    n = len(cols)
    ranges = {f"__b{i}": F.when(F.col(c).isNull(), F.lit(0)).otherwise(bucket_of(F.col(c), bounds)).cast("bigint")
              for i, (c, bounds) in enumerate(zip(cols, _boundaries(df, cols, 1 << bits)))}
    z = F.lit(0).cast("bigint")
    for bit in range(bits):
        for i in range(n):
            bit_val = F.shiftright(F.col(f"__b{i}"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit_val, bit * n + (n - 1 - i)))
    return df.withColumns(ranges).withColumn("__z", z).drop(*ranges)


def cluster(df: DataFrame, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted by ``cols`` (one key) or by their Z-order value and then
    ``cols`` (several keys).  Output columns are unchanged.

    Ranges are cut at whole values, however alike they begin, and where one value fills more than a
    partition, at a hash of the row, so that no key makes a partition too large."""
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    row_hash = F.xxhash64(*df.columns)
    if len(cols) == 1:
        return df.repartitionByRange(n, F.col(cols[0]), row_hash).sortWithinPartitions(cols[0])
    z = zorder_value(df, cols)
    return z.repartitionByRange(n, "__z", *cols, row_hash).sortWithinPartitions("__z", *cols).drop("__z")


def rewrite_clustered(df: DataFrame, path: str, cols: list[str], partitions: int | None = None) -> str:
    """Write ``df`` clustered on ``cols`` to ``path`` (a new location)."""
    cluster(df, cols, partitions).write.mode("overwrite").parquet(path)
    return path


def table_statistics(spark: SparkSession, path: str, name_hint: str = "t", scan: bool = True) -> dict:
    """Collect table-level statistics (row count, size in bytes) for the planner.

    The Parquet folder is registered as an external table in the session catalog and
    analyzed; the statistics are read back from the catalog.  With ``scan=False`` only
    the size is collected, from the file listing, without reading the data."""
    name = f"stats_{re.sub(r'[^A-Za-z0-9_]', '_', name_hint)}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS" + ("" if scan else " NOSCAN"))
    try:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Statistics'").collect()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # external table: the files stay
    text = rows[0]["data_type"] if rows else ""
    size = re.search(r"(\d+) bytes", text)
    count = re.search(r"(\d+) rows", text)
    return {"table": name, "size_bytes": int(size.group(1)) if size else None,
            "row_count": int(count.group(1)) if count else None}


def file_count(spark: SparkSession, path: str) -> int:
    """Number of data files of a Parquet table (from the file listing, no data read)."""
    return len(spark.read.parquet(path).inputFiles())
