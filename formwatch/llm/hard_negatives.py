"""Hard negatives: rows of another label that score close to an anchor's positives.

A score is the inner product of two whole-number vectors.  An anchor's positives are its
best other rows of the same label; a positive's hard negatives are the best rows of other
labels whose score lies in a window below the positive's.  Both are one kind of search: the
best k rows, of the same or of other labels, with a score in a window.

Rows are dealt out by label, length and id, so that a label may be of any size.  Each task
grows cover trees over its rows, one for each label of a batch.  An extra coordinate gives all
vectors of a tree the same length M, which turns inner products into distances d:
q.x = (|q|^2 + M^2 - d^2) / 2.  Each level covers its node's rows with balls of a smaller radius;
centre and radius bound the scores in a node from both sides.  The search goes down best
first, skips nodes outside the window and scores the rows at the leaves exactly.  Where
smaller balls would hold only a few rows each, as with vectors in random directions, a node
stays a leaf.  A search over every 64th row comes first and raises the windows' lower ends.

Rows take no part with a null label, a null vector or a component that is null or not
finite.  Shorter vectors count as filled up with zeros.  Components and scores beyond 64 bits
count as the largest number of 64 bits.  Equal scores rank by ascending vec_id; equal rows
under different ids all count."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored

LARGEST = 2**63 - 1
SHRINK = 0.8           # radius of a level's balls against that of the level above
ROWS_PER_BALL = 32     # a node is divided only if its balls hold this many rows on average


@dataclass(frozen=True)
class Search:
    """The best rows for ``anchor`` with a score from ``low`` to ``high``."""
    number: int
    anchor: int
    label: int
    vector: np.ndarray
    same_label: bool
    low: int = -LARGEST
    high: int = LARGEST


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector (floor(scale * component)) of the rows that take part."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = embeddings.select("vec_id", F.col("label").cast("long").alias("label"), x.alias("x")).where(
        F.col("label").isNotNull() & F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))))
    return usable.select("vec_id", "label", F.transform("x", lambda v: F.floor(v * scale)).alias("vector"))


class CoverTree:
    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        squares = (rows.astype(float) ** 2).sum(axis=1)
        self.length2 = squares.max()
        # Sums of products stay exact in a double up to 2^53; larger ones need Python's numbers.
        self.rows = rows.astype(float if self.length2 < 2**50 else object)
        self.ids = ids
        points = np.column_stack([rows, np.sqrt(self.length2 - squares)])
        centers, self.radii, self.children, self.leaves = [], [], [], {}
        waiting = [(np.arange(len(ids)), 0, np.inf, None)]
        while waiting:
            members, center, cover, parent = waiting.pop()
            node = len(self.children)
            if parent is not None:
                self.children[parent].append(node)
            self.children.append([])
            away = np.sqrt(((points[members] - points[center]) ** 2).sum(axis=1))
            centers.append(center)
            self.radii.append(away.max())
            radius = SHRINK * min(cover, away.max())
            balls = self._balls(points, members, center, away, radius)
            if balls is None:
                self.leaves[node] = members
            else:
                waiting.extend((inside, middle, radius, node) for inside, middle in balls)
        self.centers, self.radii = points[centers], np.array(self.radii)

    @staticmethod
    def _balls(points, members, center, away, radius) -> list | None:
        """Balls of ``radius`` that cover the members, the first around the same centre; None if too many."""
        if radius == 0 or len(members) < 2 * ROWS_PER_BALL:
            return None
        balls = []
        while len(members):
            if (len(balls) + 1) * ROWS_PER_BALL > len(away):
                return None
            distance = np.sqrt(((points[members] - points[center]) ** 2).sum(axis=1))
            inside = distance <= radius
            balls.append((members[inside], center))
            members = members[~inside]
            center = members[0] if len(members) else None
        return balls

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each node's rows can have, rounded outwards."""
        query = query.astype(float)
        own = query @ query
        apart = np.sqrt(((self.centers[:, :-1] - query) ** 2).sum(axis=1) + self.centers[:, -1] ** 2)
        slack = 1 + 1e-9 * (own + self.length2)
        nearest, farthest = np.maximum(apart - self.radii, 0), apart + self.radii
        return (own + self.length2 - farthest**2) / 2 - slack, (own + self.length2 - nearest**2) / 2 + slack

    def search(self, wanted: Search, k: int, best: list) -> None:
        """Add this tree's results to ``best``, a heap of (score, -vec_id) with at most k."""
        lows, highs = self.bounds(wanted.vector)
        open_nodes = [(-min(highs[0], wanted.high), 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            least = max(wanted.low, best[0][0]) if len(best) == k else wanted.low
            if -bound < least:
                return
            for child in self.children[node]:
                if lows[child] <= wanted.high:
                    heapq.heappush(open_nodes, (-min(highs[child], wanted.high), child))
            if node not in self.leaves:
                continue
            members = self.leaves[node]
            scores = self.rows[members] @ wanted.vector.astype(self.rows.dtype)
            if self.rows.dtype == object:
                scores = np.clip(scores, -LARGEST, LARGEST)
            fitting = (scores >= least) & (scores <= wanted.high) & (self.ids[members] != wanted.anchor)
            scores, ids = scores[fitting], self.ids[members[fitting]]
            for row in np.lexsort((ids, -scores))[:k]:
                found = (int(scores[row]), -int(ids[row]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def best_in_windows(index: DataFrame, searches: list[Search], k: int) -> DataFrame:
    """number, rank, vec_id and score: the best k rows of every search."""
    shared = index.sparkSession.sparkContext.broadcast(searches)

    def search(batches):
        best = {s.number: [] for s in shared.value}
        for batch in batches:
            labels = np.asarray(batch.column("label"))
            rows = np.asarray(batch.column("vector").flatten()).reshape(len(labels), -1)
            for label in np.unique(labels):
                of_label = labels == label
                tree = CoverTree(np.asarray(batch.column("vec_id"))[of_label], rows[of_label])
                for s in shared.value:
                    if (s.label == label) == s.same_label:
                        tree.search(s, k, best[s.number])
        found = [(number, -row, score) for number, heap in best.items() for score, row in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*found) if found else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))], ["number", "vec_id", "score"])

    order = Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    return (index.mapInArrow(search, "number int, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search_all(index: DataFrame, searches: list[Search], k: int) -> DataFrame:
    """``best_in_windows``, with lower ends raised to the k-th best score among every 64th row."""
    sample = index.where(F.pmod(F.xxhash64("vec_id"), F.lit(64)) == 0)
    least = {r["number"]: r["score"] for r in best_in_windows(sample, searches, k).where(F.col("rank") == k).collect()}
    return best_in_windows(index, [replace(s, low=max(s.low, least.get(s.number, s.low))) for s in searches], k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        lowest_pct: int = 80, scale: int = 256, anchors_per_block: int = 5000) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  A negative
    scores from ``lowest_pct`` percent of the positive's score up to that score.  Anchors are worked
    off in blocks of about ``anchors_per_block``, so the driver and every executor hold no more at once."""
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = whole_vectors(embeddings, scale)
    rows, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    # An explicit number: by their few bytes, the rows would all go to one task.
    tasks = max(rows // 100_000, min(rows // 2000, 3 * spark.sparkContext.defaultParallelism), 1)
    length = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(max(width, 1)) - F.size("vector"), F.lit(0))))
    index = stored(vectors.withColumns({"length": length, "vector": filled})
                   .repartitionByRange(tasks, "label", "length", "vec_id").sortWithinPartitions("label", "length", "vec_id")
                   .drop("length"), "vectors-by-label")
    anchors = index.where(is_anchor)
    blocks = -(-anchors.count() // anchors_per_block)
    results = [spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")]
    for block in range(blocks):
        searches = [Search(i, r["vec_id"], r["label"], np.array(r["vector"], np.int64), True) for i, r in enumerate(
            anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect())]
        found = search_all(index, searches, positives).where("score >= 0").collect()
        pairs = [(i, searches[r["number"]].anchor, r["vec_id"], r["score"]) for i, r in enumerate(found)]
        windows = [replace(searches[r["number"]], number=i, same_label=False, low=-(-lowest_pct * r["score"] // 100), high=r["score"])
                   for i, r in enumerate(found)]
        of_pair = spark.createDataFrame(pairs, "number int, anchor_id bigint, positive_id bigint, positive_score bigint")
        results.append(stored(search_all(index, windows, negatives).join(F.broadcast(of_pair), "number").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
