"""Spark session settings and the shared folders a job writes to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str | None = None, app_name: str = "formwatch",
                  extra_conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    ``formwatch.warehouse`` wins when set; otherwise the session's SQL warehouse, which
    on a cluster is shared storage.
    """
    root = spark.conf.get("formwatch.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, so reruns never see each other's files."""
    return f"{warehouse_root(spark)}/formwatch/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is registered, so that
    ``DataFrame.checkpoint`` and stream checkpoints land on shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{warehouse_root(spark)}/formwatch/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def scale_conf(total_cores: int, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a cluster of ``total_cores`` reading ``input_bytes``.

    Scan splits and post-shuffle partitions target ``partition_bytes`` each, which fits
    comfortably in an executor core's share of memory.  The initial shuffle partition
    count is the larger of three waves over all cores and the input split count; adaptive execution then coalesces small shuffle partitions toward the
    advisory size and splits skewed ones, so the initial count only has to be high
    enough for the largest shuffle.  For 100 TB this gives about 400,000
    initial partitions of 256 MB of input each, coalesced at run time."""
    splits = max(1, input_bytes // partition_bytes)
    shuffle = max(3 * total_cores, splits)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }
