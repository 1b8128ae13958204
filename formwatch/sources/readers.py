"""Scans of the input tables and raw CSV files.

Inputs are always read with an explicit schema: inference costs a second pass over the
files and would turn an identifier such as 0000320193 into the integer 320193.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from formwatch.sources.schemas import QUARTERLY_POSITION_SCHEMA, RAW_TABLE_SCHEMAS

# The tables that every load needs; quarterly positions are an input of their own jobs only.
INPUT_TABLES = list(RAW_TABLE_SCHEMAS)
SCHEMAS = {**RAW_TABLE_SCHEMAS, "quarterly_positions": QUARTERLY_POSITION_SCHEMA}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table (Parquet) from ``base_dir`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_value: str | None = None) -> DataFrame:
    """Read CSV files with a header row, keeping text byte for byte (no trimming).

    With a schema nothing is inferred; without one the types are inferred (a second
    pass over the data).  ``null_value`` names the text that stands for NULL, so that
    an empty string stays an empty string."""
    reader = (spark.read.option("header", True).option("multiLine", False)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def table_preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
