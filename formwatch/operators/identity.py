"""Company identity resolution: connected components of the cik <-> name graph.

Company ids that share a name, and names that share an id, belong to one identity;
chains of any length join.  Components are found by iterative minimum-label
propagation over the distinct (cik, name) edges: every name takes the smallest label of
its ids, then every id the smallest label of its names, until no label changes.  Each
round ends by replacing each label with its own label, which halves the way still to go
in a long chain.  Labels are checkpointed each round so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.session import checkpoint_root


def identity_edges(*sources: DataFrame) -> DataFrame:
    """Distinct (cik, name) pairs with both parts present, from any number of frames
    holding ``cik`` and ``company_name``."""
    edges = None
    for df in sources:
        part = df.select("cik", F.col("company_name").alias("name"))
        edges = part if edges is None else edges.unionByName(part)
    return edges.where(F.col("cik").isNotNull() & F.col("name").isNotNull()).distinct()


def propagate_min_labels(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """(cik, group_id): the smallest cik of each id's component.  ``ids`` lists every id
    (ids without edges form their own component)."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    labels = ids.select("cik").distinct().withColumn("label", F.col("cik")).checkpoint()
    while True:
        name_label = edges.join(labels, "cik").groupBy("name").agg(F.min("label").alias("nl"))
        via_names = edges.join(name_label, "name").groupBy("cik").agg(F.min("nl").alias("cand"))
        hooked = (labels.join(via_names, "cik", "left")
                  .select("cik", F.least("label", F.coalesce("cand", "label")).alias("label")).checkpoint())
        further = hooked.select(F.col("cik").alias("label"), F.col("label").alias("next"))
        updated = hooked.join(further, "label").select("cik", F.col("next").alias("label")).checkpoint()
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "cik")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels.withColumnRenamed("label", "group_id")


def company_identity_groups(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per id: its group (smallest id of the component), the number of ids and
    the number of names in the component."""
    groups = propagate_min_labels(edges, ids)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    names = (edges.join(groups, "cik").groupBy("group_id")
             .agg(F.count_distinct("name").alias("names")))
    return (groups.join(sizes, "group_id").join(names, "group_id", "left")
            .select("cik", "group_id", "group_size",
                    F.coalesce(F.col("names"), F.lit(0)).cast("bigint").alias("names")))
