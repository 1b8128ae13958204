"""Ranked lexical search: exact best documents by inner product, found with ball trees.

Terms are runs of ASCII letters and digits and of anything beyond ASCII, A-Z lower-cased.
With N documents that have terms, L terms in all, n terms in a document, df documents that
hold a term and tf occurrences of it in the document, all in whole numbers except the logarithm:

    weight  = floor(1000 ln((2 N + 2) / (2 df + 1)))
    impact  = 10^9 tf div (1000 tf + 20 m)   with   m = 50 + 50 n N div L
    score   = sum of weight * impact over the query's distinct terms

A document is a sparse vector of impacts and a query one of weights, so a score is their
inner product.  Documents are read once for each block of queries and reduced to the terms
that the block asks for.  Every task grows a ball tree over each batch of its documents: a
node has its documents' centroid c and a radius r, and no document in it can score more than
q.c + |q| r, rounded up safely.  For each query the subtrees are visited best first until none can reach
the worst result so far; documents at the leaves are scored exactly in whole numbers.  A
search over every 64th document comes first: its results are a floor for all tasks.

Null counts as empty text; documents without terms match nothing.  Rows with the same query
id, null included, are one query with the terms of them all.  Equal scores rank by ascending
doc_id.  Other columns are ignored, whatever their names."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored, text_or_empty

# Lower-cases A-Z and turns all other ASCII characters except letters and digits into spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
LEAF_DOCUMENTS = 64
ENTRIES_PER_TREE = 4_000_000


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def query_terms(queries: DataFrame, id_column: str) -> DataFrame:
    """id and its distinct terms, one row for each query id."""
    distinct = F.udf(lambda text: list(set(terms_of(text))), "array<binary>", useArrow=False)
    return (queries.select(F.col(id_column).alias("id"), F.explode_outer(distinct(text_or_empty())).alias("term"))
            .groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all its terms), terms (their numbers in ``vocabulary``) and tfs of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        for batch in batches:
            totals, terms, tfs = [], [], []
            for text in batch.column(1):
                here = Counter(terms_of(text.as_py()))
                found = [(known[t], c) for t, c in here.items() if t in known]
                totals.append(here.total())
                terms.append([t for t, _ in found])
                tfs.append([c for _, c in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(tfs, pa.list_(pa.int64()))],
                ["doc_id", "n", "terms", "tfs"])

    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, tfs array<bigint>")


@dataclass
class Vectors:
    """Sparse rows: entries ``starts[i]`` to ``starts[i + 1]`` belong to document ``ids[i]``."""
    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(self.ids[rows], starts, self.terms[entries], self.impacts[entries])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of every row with a dense vector; no row is empty."""
        return np.add.reduceat(self.impacts * dense[self.terms], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        entries = slice(self.starts[row], self.starts[row + 1])
        return np.bincount(self.terms[entries], self.impacts[entries], width)


def vectors(batch: pa.RecordBatch, documents: int, all_terms: int):
    """The documents of a batch that have query terms, as ``Vectors`` of bounded size."""
    sizes = np.asarray(batch.column("terms").value_lengths())
    rows = np.flatnonzero(sizes)
    lengths = np.asarray([50 + 50 * n * documents // all_terms for n in batch.column("n").to_pylist()], np.int64)
    tfs = np.asarray(batch.column("tfs").flatten())
    impacts = 10**9 * tfs // (1000 * tfs + 20 * np.repeat(lengths, sizes))
    whole = Vectors(np.asarray(batch.column("doc_id")), np.concatenate([[0], np.cumsum(sizes)]),
                    np.asarray(batch.column("terms").flatten()), impacts)
    trees = np.cumsum(sizes[rows]) // ENTRIES_PER_TREE
    for tree in np.unique(trees):
        yield whole.take(rows[trees == tree])


class BallTree:
    """Documents halved again and again between two far ones, down to small leaves."""

    def __init__(self, documents: Vectors, width: int):
        self.centers, self.radii, self.children, self.leaves = [], [], [], {}
        waiting = [(documents, None)]
        while waiting:
            part, parent = waiting.pop()
            node = len(self.children)
            if parent is not None:
                self.children[parent].append(node)
            self.children.append([])
            center = np.bincount(part.terms, part.impacts, width) / len(part.ids)
            squares = np.add.reduceat(part.impacts.astype(float) ** 2, part.starts[:-1])
            away = squares - 2 * part.times(center) + center @ center
            self.centers.append(center)
            # Squares this large lose up to their last digits in the subtraction.
            self.radii.append(math.sqrt(max(away.max(), 0) + 1e-9 * (squares.max() + center @ center)))
            if len(part.ids) <= LEAF_DOCUMENTS:
                self.leaves[node] = part
                continue
            one = part.dense(int(away.argmax()), width)
            to_one = squares - 2 * part.times(one)
            other = part.dense(int(to_one.argmax()), width)
            order = np.argsort(part.times(other - one), kind="stable")
            for half in np.array_split(order, 2):
                waiting.append((part.take(half), node))
        self.centers, self.radii = np.array(self.centers), np.array(self.radii)

    def search(self, terms: np.ndarray, weights: np.ndarray, dense: np.ndarray, k: int, floor: int, best: list) -> None:
        """Add this tree's results to ``best``, a heap of (score, -doc_id) with at most k of at least ``floor``.

        ``dense`` holds the query's weights by term number."""
        norm = math.sqrt(float(weights @ weights))
        bounds = (self.centers[:, terms] @ weights + norm * self.radii) * (1 + 1e-9) + 1
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            least = max(floor, best[0][0]) if len(best) == k else floor
            if -bound < least:
                return
            for child in self.children[node]:
                heapq.heappush(open_nodes, (-bounds[child], child))
            if node in self.leaves:
                leaf = self.leaves[node]
                scores = leaf.times(dense)
                for row in np.flatnonzero(scores >= least):
                    found = (int(scores[row]), -int(leaf.ids[row]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)


def best_of_each_task(counts: DataFrame, queries: list[tuple], documents: int, all_terms: int, width: int, k: int,
                      floors: dict[int, int]) -> DataFrame:
    """query, doc_id and score: the up to k best documents that each task has for each query.

    ``queries`` has a number, term numbers and weights for each."""
    shared = counts.sparkSession.sparkContext.broadcast((queries, floors))

    def search(batches):
        asked, least = shared.value
        best = {number: [] for number, _, _ in asked}
        dense = np.zeros(width, np.int64)
        for batch in batches:
            for part in vectors(batch, documents, all_terms):
                tree = BallTree(part, width)
                for number, terms, weights in asked:
                    dense[terms] = weights
                    tree.search(terms, weights, dense, k, max(1, least.get(number, 1)), best[number])
                    dense[terms] = 0
        rows = [(number, -doc, score) for number, found in best.items() for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([], [], []), (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    return counts.mapInArrow(search, "query int, doc_id bigint, score bigint")


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(documents: DataFrame, queries: DataFrame, id_column: str = "item_id", k: int = 50,
                     queries_per_block: int = 1000) -> DataFrame:
    """The query's id, rank (from 1), doc_id and score of each query's k best documents with a score above 0.

    ``queries`` has ``id_column`` and text.  They are worked off in blocks of about ``queries_per_block``,
    so what reaches the driver and every executor doesn't grow with their number."""
    spark = documents.sparkSession
    ship_package(spark)
    asked = stored(query_terms(queries, id_column), "query-terms")
    blocks = -(-asked.count() // queries_per_block)
    results = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        vocabulary = {term: i for i, term in enumerate(sorted({bytes(t) for r in rows for t in r["terms"]}))}
        counts = stored(term_counts(documents, vocabulary), "term-counts")
        n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        holders = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in holders.items()}
        numbered = []
        for number, row in enumerate(rows):
            terms = [t for t in (vocabulary[bytes(t)] for t in row["terms"]) if t in weights]
            numbered.append((number, np.array(terms, np.int64), np.array([weights[t] for t in terms], np.int64)))

        def search(part: DataFrame, floors: dict[int, int]) -> DataFrame:
            return ranked(best_of_each_task(part, numbered, n_docs, n_terms, len(vocabulary), k, floors), k)

        sampled = search(counts.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0), {})
        floors = {r["query"]: r["score"] for r in sampled.where(F.col("rank") == k).collect()}
        ids = spark.createDataFrame([(number, row["id"]) for number, row in enumerate(rows)],
                                    f"query int, {id_column} {queries.schema[id_column].dataType.simpleString()}")
        results.append(stored(search(counts, floors).join(F.broadcast(ids), "query")
                              .select(id_column, "rank", "doc_id", "score"), "search-results"))
    if not results:
        return spark.createDataFrame([], f"{id_column} {queries.schema[id_column].dataType.simpleString()}, "
                                         "rank int, doc_id bigint, score bigint")
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found
