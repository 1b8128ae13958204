"""Table writers: overwrite, append, schema-widening append, calendar partitions and
fixed-schema audit inserts.  Parquet is the storage format; every writer returns the
path it wrote so the caller can read the table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitioned_writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    if not partition_by:
        return df.write.mode(mode)
    # Gather each partition value's rows into few tasks (one file per value instead of
    # one per task and value); adaptive execution splits a value that is too large.
    return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)


def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table's contents.  The target must not be an input of ``df``."""
    _partitioned_writer(df, "overwrite", partition_by).parquet(path)
    return path


def write_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    _partitioned_writer(df, "append", partition_by).parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, *by: str) -> str:
    """Write ``df``, replacing only the partitions that it has rows of."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
    return path


def append_widening(df: DataFrame, path: str) -> str:
    """Append a batch that may carry new columns; read back with ``read_widened``."""
    return write_append(df, path)


def read_widened(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose files have different column sets; missing columns are NULL."""
    return spark.read.option("mergeSchema", True).parquet(path)


CALENDAR_GRAINS = {
    "month": ("year", "month"),
    "quarter": ("year", "quarter"),
}


def with_calendar_columns(df: DataFrame, date_col: str, grain: str = "month") -> DataFrame:
    """Add year and month (or quarter) of ``date_col``; NULL dates give NULL parts."""
    d = F.col(date_col)
    second = F.month(d) if grain == "month" else F.quarter(d)
    return df.withColumns({"year": F.year(d), CALENDAR_GRAINS[grain][1]: second})


def write_calendar_partitioned(df: DataFrame, path: str, date_col: str, grain: str = "month") -> str:
    """Write partitioned by year and month/quarter of ``date_col``.

    With dynamic partition overwrite, a rewrite replaces only the partitions present in
    the new data.  The rebalance hint lets adaptive execution split a heavy month over
    several tasks and files instead of sending it to one task.
    """
    parts = list(CALENDAR_GRAINS[grain])
    staged = with_calendar_columns(df, date_col, grain).hint("rebalance", *parts)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))
    return path


def read_calendar_partitioned(spark: SparkSession, path: str, date_col: str,
                              start=None, end=None, grain: str = "month") -> DataFrame:
    """Read a calendar-partitioned table, pruning partitions outside [start, end].

    A filter on the date column alone cannot prune year/month folders, so the reader
    adds the matching predicate on the partition columns."""
    df = spark.read.parquet(path)
    if start is None and end is None:
        return df
    key = F.col("year") * 100 + (F.col("month") if grain == "month" else F.col("quarter") * 3)
    cond = F.lit(True)
    if start is not None:
        first = start.year * 100 + (start.month if grain == "month" else ((start.month - 1) // 3 + 1) * 3)
        cond = cond & (key >= F.lit(first)) & (F.col(date_col) >= F.lit(start))
    if end is not None:
        last = end.year * 100 + (end.month if grain == "month" else ((end.month - 1) // 3 + 1) * 3)
        cond = cond & (key <= F.lit(last)) & (F.col(date_col) <= F.lit(end))
    return df.where(cond)


def project_declared(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Project a batch onto a fixed schema by column name.

    Omitted columns take their default or NULL; columns outside the schema are
    dropped.  A NULL in a non-nullable column raises when the rows are written, which
    aborts the whole write job, so nothing is committed."""
    defaults = defaults or {}
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            c = F.col(field.name).cast(field.dataType)
        elif field.name in defaults:
            c = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {field.name}"))
                       .cast(field.dataType)).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def append_declared(df: DataFrame, path: str, schema: T.StructType, defaults: dict | None = None,
                    partition_by: list[str] | None = None) -> str:
    """Insert into a fixed-schema table, creating it on first use."""
    return write_append(project_declared(df, schema, defaults), path, partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view under ``name`` (a definition, nothing is
    computed) and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each named table: one count per table, unioned."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out


def catalog_row_counts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """table_name, row_count of every table and view listed in a catalog database."""
    names = [t.name for t in spark.catalog.listTables(database)]
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    qualified = {n: f"{database}.{n}" if database else n for n in names}
    return table_row_counts({n: spark.table(q) for n, q in qualified.items()})

