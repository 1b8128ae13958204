"""The bronze layer: raw feeds exactly as received, each load's rows under a load of their own.

A feed's table is partitioned by load id.  A load that is repeated under the same id replaces
the rows of its first attempt, and no load touches another's."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.sources.sinks import replace_partitions

LOAD = "load_id"


def load_name(now: datetime) -> str:
    """A load's id: ids sort in the order of their times."""
    return now.astimezone(timezone.utc).strftime("load-%Y%m%dT%H%M%S.%fZ")


def land(feed: DataFrame, path: str, now: datetime, load_id: str | None = None) -> DataFrame:
    """Append a feed to its bronze table and return the rows of this load, read back.

    All values stay as they are; a stamp that the feed carries itself is replaced by ``now``."""
    load_id = load_id or load_name(now)
    stamped = feed.withColumn("ingest_time", F.lit(now).cast("timestamp"))
    replace_partitions(stamped.withColumn(LOAD, F.lit(load_id)), path, LOAD)
    return read_bronze(feed.sparkSession, path, load_id)


def read_bronze(spark: SparkSession, path: str, load_id: str | None = None) -> DataFrame:
    """All rows of a bronze table, or those of one load (only its files are read)."""
    table = spark.read.parquet(path)
    if load_id is not None:
        table = table.where(F.col(LOAD) == load_id)
    return table.drop(LOAD)
