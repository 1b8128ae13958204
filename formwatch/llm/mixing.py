"""Mix sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words.  The mix is dealt out in blocks of equal size:
sources, and within a source its shards, win blocks by the highest quotients
claim / (2k + 1).  A shard then fills its quota from its documents in a seeded random
order, going round again where the quota exceeds the shard.

Results depend only on the rows and the seed, not on partitioning.  Null text has no
words; null is a source of its own; an empty table gives an empty result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.llm.common import WORD_PATTERN, stored, text_or_empty


def apportion(claims: DataFrame, party: str, group: Sequence[str] = ()) -> DataFrame:
    """Give each row (a ``party`` of its ``group``) its share of the group's ``seats``.

    ``claims`` has the columns party, group, claim and seats.  Only the last few seats of
    a party are ever in doubt: those below the count at the divisor claim / (seats - n/2)
    are sure, those above the count at claim / (seats + n/2) out of reach.  So about two
    quotients per party are ranked, however many blocks there are."""
    whole = Window.partitionBy(*group) if group else Window.partitionBy()
    n, total = F.count("*").over(whole), F.sum("claim").over(whole)

    def at(divisor_seats):
        return F.coalesce(F.floor(F.greatest(divisor_seats, F.lit(0)) * F.col("claim") / F.nullif(total, F.lit(0)) + 0.5),
                          F.lit(0)).cast("long")

    bounds = claims.withColumns({"sure": F.when(F.col("seats") > n / 2, at(F.col("seats") - n / 2)).otherwise(F.lit(0)),
                                 "reach": at(F.col("seats") + n / 2)})
    left = F.col("seats") - F.col("all_sure")
    contested = (bounds.withColumn("all_sure", F.sum("sure").over(whole)).where("reach > sure")
                 .withColumn("k", F.explode(F.sequence("sure", F.col("reach") - 1)))
                 .withColumn("quotient", F.col("claim") / (2 * F.col("k") + 1)))
    by_quotient = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(F.desc("quotient"), party)
    won = (contested.withColumn("place", F.row_number().over(by_quotient)).where(F.col("place") <= left)
           .groupBy(*group, party).agg(F.count("*").alias("extra")))
    return (bounds.join(won, [*group, party], "left")
            .withColumn("seats", F.col("sure") + F.coalesce("extra", F.lit(0))).drop("sure", "reach", "extra"))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Per source: its number in code-point order (null last), size, documents and target.

    The sources share the total size by weight; a target stops at ``max_repeats`` times
    its source and the excess goes to the others by weight.  With the sources ordered by
    the level at which they fill up, that common level is the highest one that capping
    some first of them leaves for the rest.  One row per source passes through here."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    per_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
                  .withColumn("source_no", F.row_number().over(order) - 1)
                  .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]),
                                                     (F.col("source_no") % len(weights) + 1).cast("int")))
                  .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, rest = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    return (per_source.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_no", "source_size", "documents", "target"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3,
                block_words: int = 16, shard_documents: int = 1000, seed: int = 7) -> DataFrame:
    """doc_id, size, source_size, target and taken: the words the mix takes of each document.

    ``weights`` are dealt to the sources in order, repeating.  No document is taken more
    than ``max_repeats`` times over.  A source is hashed into shards of about
    ``shard_documents`` documents, so that the largest source is no larger a task."""
    sizes = stored(documents.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
                                    .cast("long").alias("size")), "document-sizes")
    sources = source_targets(sizes, weights, max_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words).cast("long")
    sources = stored(apportion(sources.withColumns({"claim": F.col("target"), "seats": blocks}), "source_no"),
                     "source-quotas")
    shard = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("documents") / shard_documents))
    placed = (sizes.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source")))
              .select("doc_id", "size", "source_no", "source_size", "target", "seats", shard.alias("shard")))
    shards = placed.groupBy("source_no", "shard").agg(F.sum("size").alias("claim"), F.first("seats").alias("seats"))
    quotas = apportion(shards, "shard", ["source_no"]).select(
        "source_no", "shard", F.col("claim").alias("shard_size"),
        F.least(F.col("seats") * block_words, F.col("claim") * max_repeats).alias("quota"))
    shuffled = (Window.partitionBy("source_no", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    laid_out = (placed.withColumn("before", F.coalesce(F.sum("size").over(shuffled), F.lit(0)))
                .join(quotas, ["source_no", "shard"]))
    rounds = F.coalesce(F.expr("quota div nullif(shard_size, 0)"), F.lit(0))
    last_round = F.col("quota") - rounds * F.col("shard_size") - F.col("before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last_round))
    return laid_out.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))
