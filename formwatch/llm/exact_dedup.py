"""Exact deduplication against a persistent digest index.

The index is a table with one row per distinct text: its digest and the document that
stands for it, bucketed and sorted by digest.  A new batch is reduced to one row per
digest, anti-joined with the index bucket by bucket (the index side is neither shuffled
nor rewritten), and what is new is appended.

Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
Within a batch the largest doc_id of equal texts stays; a text that is indexed already
keeps its first representative.  An empty batch changes nothing and gives no rows.
Columns other than doc_id and text are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.llm.common import lower_ascii, shared_folder, stored, text_or_empty


class DigestIndex:
    """The digest index in catalog table ``name``, created in folder ``path`` when missing.

    ``buckets`` is fixed at creation; it defaults to the session's shuffle partitions."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if not spark.catalog.tableExists(name):
            self._append(spark.createDataFrame([], "digest string, keep_id bigint"))

    @classmethod
    def new(cls, spark: SparkSession) -> DigestIndex:
        """An empty index in a new folder of the shared checkpoint folder."""
        path = shared_folder(spark, "digest-index")
        return cls(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)

    def _append(self, rows: DataFrame) -> None:
        # One task per bucket, so that every append adds one sorted file to each.
        (rows.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))

    def add(self, documents: DataFrame) -> DataFrame:
        """Index a batch; return doc_id, keep_id, group_size (equal texts in the batch),
        kept and text_sha256 for each of its documents."""
        digests = stored(documents.select("doc_id", F.sha2(lower_ascii(text_or_empty()), 256).alias("digest")),
                         "digests")
        # Partial aggregation leaves one row per task of even the most copied text.
        groups = stored(digests.groupBy("digest").agg(F.max("doc_id").alias("newest_id"),
                                                      F.count("*").alias("group_size")), "digest-groups")
        fresh = groups.hint("merge").join(self.spark.table(self.name), "digest", "left_anti")
        self._append(fresh.select("digest", F.col("newest_id").alias("keep_id")))
        kept = stored(groups.hint("merge").join(self.spark.table(self.name), "digest")
                      .select("digest", "keep_id", "group_size"), "digest-kept")
        # Both sides are plain scans: adaptive execution can split the partition of a hot text.
        return digests.join(kept, "digest").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"))
