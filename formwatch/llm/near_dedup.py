"""Near-duplicate groups by circulant MinHash.

A document's set holds its distinct shingles of consecutive words (ASCII lower case); with
fewer words than a shingle has, the whole sequence is one.  Documents without words have
an empty set and are linked with nothing.  Documents whose sets have a Jaccard similarity
of at least the threshold are linked, and linked documents form a group.

1. Signatures.  A first permutation places each shingle on a circle; a second one, shifted
   by k places, gives coordinate k.  The coordinates are cut into bands.
2. Documents with the same set are one class from here on; its smallest id stands for it.
3. Classes that agree in a band share a bucket.  Every member is compared with the
   bucket's smallest id only, and the links found give groups.
4. Where a bucket still spans several groups, its most typical member (the one with the
   largest share of shingles that others have too) is compared with all of its members.
   The smallest id may be an outlier that few are close to; this one joins what surrounds it.
5. Members still outside the bucket's largest group are compared with those of other groups.

Steps 4 and 5 leave out pairs that can't reach the threshold by two exact bounds: shingles
that no other document there has can't be shared, and two sets differ in at least as many
shingles as their parity bits do (for each of 1024 cells, whether it holds an odd number of
the set's shingles).  So every pair that shares a bucket is connected already, ruled out or
compared.

Each comparison counts both full sets exactly.  With the default 40 bands of 6 a pair
right at similarity 0.8 is missed with probability 5e-6."""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored, text_or_empty
from formwatch.llm.components import connected_components

CIRCLE = 1 << 20
PARITY_WORDS = 16  # of 64 bits
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(self) >= 500_000:
            self.clear()
        if len(word) <= 100:
            self[word] = value
        return value


WORD_HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[4]
    return x ^ (x >> np.uint64(29))


def shingle_hashes(text: str, words_per_shingle: int) -> np.ndarray:
    """The document's set: sorted distinct 64-bit shingle hashes."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(words_per_shingle, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total = mixed(total + hashes[i:i + n]) * _ODD[0]
    return np.unique(total)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """One bit for each cell of hashes: does the set have an odd number of them?"""
    cells = (shingles >> np.uint64(54)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=64 * PARITY_WORDS).astype(np.uint8) & 1).view(np.int64)


@lru_cache(maxsize=1)
def permutations(coordinates: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and for each place the second one's next ``coordinates`` values."""
    rng = np.random.default_rng(seed)
    first, second = rng.permutation(CIRCLE), rng.permutation(CIRCLE).astype(np.uint32)
    return first, np.lib.stride_tricks.sliding_window_view(np.concatenate([second, second[:coordinates]]), coordinates)


def band_hashes(shingles: np.ndarray, bands: int, rows: int, seed: int) -> list[int]:
    first, shifted = permutations(bands * rows, seed)
    places = first[(shingles % np.uint64(CIRCLE)).astype(np.int64)]
    signature = np.min([shifted[places[i:i + 1024]].min(axis=0) for i in range(0, len(places), 1024)], axis=0)
    total = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        total = mixed(total * _ODD[1] + column)
    return total.view(np.int64).tolist()


def signatures(documents: DataFrame, shingle_words: int, bands: int, rows: int, seed: int) -> DataFrame:
    """doc_id, n_shingles, set_digest and bands (null and empty for an empty set)."""
    def sign(text):
        shingles = shingle_hashes(text, shingle_words)
        if not len(shingles):
            return 0, None, []
        return len(shingles), blake2b(shingles, digest_size=16).hexdigest(), band_hashes(shingles, bands, rows, seed)

    signed = F.udf(sign, "n_shingles bigint, set_digest string, bands array<bigint>", useArrow=False)
    return documents.select("doc_id", signed(text_or_empty()).alias("s")).select("doc_id", "s.*")


def linked_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets reach the threshold."""
    def reach(x, y):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= threshold_pct * (len(x) + len(y) - shared)

    linked = F.udf(reach, "boolean", useArrow=False)
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(linked("x", "y")).select("a", "b"))


def sharable(members: DataFrame, sets: DataFrame, threshold_pct: int, passes: int = 3) -> DataFrame:
    """(doc_id, sharable): how many shingles of a member (doc_id, n) others have too.

    Members that can't reach the threshold with anyone are left out, and the others are
    counted again without them.  Tokens of 32 bits do: a collision only loosens the bound."""
    to_tokens = F.udf(lambda data: np.frombuffer(data, np.uint64).astype(np.uint32).view(np.int32).tolist(),
                      "array<int>", useArrow=False)
    for _ in range(passes):
        tokens = sets.join(members.select("doc_id"), "doc_id", "left_semi").select(
            "doc_id", F.explode(to_tokens("shingles")).alias("token"))
        own = (tokens.groupBy("token").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
               .where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("own")))
        members = stored(members.select("doc_id", "n").join(own, "doc_id", "left")
                         .withColumn("sharable", F.col("n") - F.coalesce("own", F.lit(0)))
                         .where(100 * F.col("sharable") >= threshold_pct * F.col("n")), "sharable-shingles")
    return members.select("doc_id", "sharable")


def split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``members`` of buckets that span several ``groups`` (id, component), with their component
    and the bucket's largest one."""
    grouped = stored(members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                     .withColumn("component", F.coalesce("component", "doc_id")), "grouped-members")
    largest = (grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
               .groupBy("bucket").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                      F.count("*").alias("groups")).where("groups > 1").select("bucket", "largest"))
    return stored(grouped.join(largest, "bucket"), "split-buckets")


def most_typical(members: DataFrame) -> DataFrame:
    """The member of each bucket with the largest share of sharable shingles; of equals, the smallest id."""
    row = F.struct(*(c for c in members.columns if c != "bucket"))
    order = F.struct(-F.col("sharable") / F.col("n"), "doc_id")
    return members.groupBy("bucket").agg(F.min_by(row, order).alias("row")).select("bucket", "row.*")


def possible_pairs(some: DataFrame, members: DataFrame, threshold_pct: int) -> DataFrame:
    """Pairs (a, b) of ``some`` members with those of other groups in their buckets, without the
    pairs that can't reach the threshold and those with the hub, which are compared already."""
    some = some.select("bucket", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of_a"),
                       F.col("sharable").alias("sharable_a"), F.col("parity").alias("parity_a"))
    most = F.least("sharable", "sharable_a")
    apart = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_a")[i])) for i in range(PARITY_WORDS))
    pairs = (some.join(members, "bucket")
             .where((F.col("of_a") != F.col("component")) & (F.col("a") != F.col("hub")) & (F.col("doc_id") != F.col("hub"))
                    & (100 * most >= threshold_pct * (F.col("n") + F.col("n_a") - most))
                    & ((100 + threshold_pct) * apart <= (100 - threshold_pct) * (F.col("n") + F.col("n_a"))))
             .select(F.least("a", "doc_id").alias("a"), F.greatest("a", "doc_id").alias("b")).distinct())
    return stored(pairs, "possible-pairs")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, threshold_pct: int = 80,
                    bands: int = 40, rows: int = 6, seed: int = 11) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id of the group) and kept for every document."""
    ship_package(documents.sparkSession)
    signed = stored(signatures(documents, shingle_words, bands, rows, seed), "signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_digest")
                     .agg(F.min("doc_id").alias("class_id")), "set-classes")
    alone = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    entries = alone.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(entries.join(shared.select("bucket", "hub"), "bucket"), "bucket-members")

    involved = members.select("doc_id").distinct()

    def to_set(text):
        shingles = shingle_hashes(text, shingle_words)
        return shingles.tobytes(), parity_bits(shingles).tolist()

    # Sorted by both sides at every size: texts are never held in memory for a join.
    sets = stored(documents.select("doc_id", "text").join(involved.hint("merge"), "doc_id", "left_semi")
                  .select("doc_id", F.udf(to_set, "shingles binary, parity array<bigint>", useArrow=False)(text_or_empty()).alias("s"))
                  .select("doc_id", "s.*"), "shingle-sets")
    pairs = members.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(linked_pairs(pairs, sets, threshold_pct), "links-to-hubs")

    groups = connected_components(links)
    split = split_buckets(members, groups)
    open_to = sharable(split.select("doc_id", "n").distinct(), sets, threshold_pct)
    split = stored(split.join(open_to, "doc_id").join(sets.select("doc_id", "parity"), "doc_id"), "open-members")
    more = linked_pairs(possible_pairs(most_typical(split), split, threshold_pct), sets, threshold_pct)
    groups = connected_components(more.union(groups))
    split = split_buckets(split.drop("component", "largest"), groups)
    more = linked_pairs(possible_pairs(split.where("component <> largest"), split, threshold_pct), sets, threshold_pct)
    components = connected_components(more.union(groups)).withColumnRenamed("id", "class_id")

    of_class = stored(classes.join(components, "class_id", "left")
                      .select("set_digest", F.coalesce("component", "class_id").alias("component_id")), "class-groups")
    return (signed.select("doc_id", "n_shingles", "set_digest").join(of_class, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
