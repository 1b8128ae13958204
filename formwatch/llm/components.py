"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import stored


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """``links`` are (a, b) with b < a: attach a and all its b to the smallest b."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def _pull_neighbours(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that has a link in ``links`` (a, b); component is the
    smallest id reachable.

    Alternating steps (attach larger neighbours, then smaller ones, to the smallest) keep
    the number of links and end with stars; the rounds grow with the logarithm of the
    longest path.  It stops when a round changes nothing, and each round is written down."""
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "links")
    seen = None
    while True:
        print_of = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if print_of == seen:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = print_of
        current = stored(_point_to_smallest(_pull_neighbours(current)), "links")
