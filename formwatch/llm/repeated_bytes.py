"""Remove every byte that a long repeated string covers, in corpora with much repetition.

A string of ``min_bytes`` counts as repeated if it also starts anywhere else, in the same
document or another; overlaps count, and matches never cross documents.

1. Contexts.  In every window of ``min_bytes`` bytes the 64-byte string with the smallest
   hash is its anchor.  Windows next to each other share it; their union is a context.
   Equal windows have equal anchors, so only contexts with the same anchor are compared.
2. A context that occurs twice is repeated as a whole, without looking at its bytes.
3. The other distinct contexts go to tasks by anchor.  Each task builds the run-compressed
   Burrows-Wheeler transform of some hundred kilobytes of contexts, samples the match lengths at
   the ends of its runs, and streams the matching statistics from them: between samples a
   match only gets shorter by one byte per step.  Long matches are marked.
4. Anchors with more than ``max_contexts`` distinct contexts would not fit one task; their
   windows are compared by hash, spread over all tasks.

Null counts as empty.  Texts are UTF-8 bytes, so what is kept is binary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored, text_or_empty

ANCHOR_BYTES = 64
SEGMENT = 1 << 19  # window starts handled at a time in very long documents
POSITION_BITS = np.uint64(20)
CHUNK_BYTES = 700_000
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64, and a random number for each byte."""
    def ladder(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return ladder(BASE), ladder(pow(BASE, -1, 1 << 64)), np.random.default_rng(17).integers(0, 1 << 63, 256, np.uint64)


class RollingHash:
    """Hashes of any substrings of ``data`` in constant time each."""

    def __init__(self, data: np.ndarray):
        up, self.down, values = powers(2 * SEGMENT)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64)])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    n = len(x)
    blocks = np.concatenate([x, np.full(-n % width, np.iinfo(x.dtype).max, x.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def contexts(text: str, min_bytes: int) -> list[tuple[int, int, int, int]]:
    """(anchor, context hash, start, end) of the contexts of a text, by start."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = []
    for base in range(0, len(data) - min_bytes + 1, SEGMENT):
        part = data[base:base + SEGMENT + min_bytes - 1]
        hashes, at = RollingHash(part), np.arange(len(part) - ANCHOR_BYTES + 1)
        anchors = hashes(at, at + ANCHOR_BYTES)
        # The position in the low bits makes the leftmost of equal anchors the smallest.
        lowest = sliding_minimum((anchors >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64),
                                 min_bytes - ANCHOR_BYTES + 1)
        first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        last = np.concatenate([first[1:], [len(lowest)]]) - 1
        place = (lowest[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
        end = last + min_bytes
        whole = mixed(hashes(first, end) + (place - first).astype(np.uint64))
        found += zip(anchors[place].view(np.int64).tolist(), whole.view(np.int64).tolist(),
                     (first + base).tolist(), (end + base).tolist())
    return found


def match_reach(data: np.ndarray) -> np.ndarray:
    """For each position, the end of the longest string from there that also starts elsewhere.

    ``data`` is a concatenation of texts, each followed by the byte 255."""
    n = len(data)
    ends = np.flatnonzero(data == 255)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i:i + n]
    # A string stops at its text's end; equal ones there differ by the texts' order.
    near_end = np.zeros(n, bool)
    for i in range(8):
        tails = ends[ends >= i] - i
        near_end[tails] = True
        key[tails] &= np.uint64((1 << 64) - (1 << 8 * (7 - i)))
    levels, length = [], 8
    while True:  # ranks by the first 8, 16, 32, ... bytes
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        steps = np.concatenate([[0], np.cumsum((ranked[1:] != ranked[:-1]) | near_end[order[1:]])])
        rank = np.empty(n + 1, np.int32)
        rank[order], rank[n] = steps, -1
        levels.append((length, rank))
        if steps[-1] == n - 1:
            break
        after = rank[np.minimum(np.arange(n) + length, n)] + 1
        key = rank[:n].astype(np.uint64) * np.uint64(n + 1) + after.astype(np.uint64)
        length *= 2
    before = data[order - 1]  # the Burrows-Wheeler transform
    run = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 255)) + 1
    x, y = order[run - 1], order[run]  # neighbours at the ends of two runs
    shared = np.zeros(len(run), np.int64)
    for size, rank in reversed(levels):
        same = rank[np.minimum(x + shared, n)] == rank[np.minimum(y + shared, n)]
        shared += size * same
    going = np.ones(len(run), bool)
    for _ in range(7):
        a, b = np.minimum(x + shared, n - 1), np.minimum(y + shared, n - 1)
        going &= (data[a] == data[b]) & (data[a] != 255)
        shared += going
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, x, x + shared)
    np.maximum.at(reach, y, y + shared)
    return np.maximum.accumulate(reach)


def repeated_spans(texts: list[bytes], min_bytes: int) -> list[tuple[int, int, int]]:
    """(text number, start, end) of the parts covered by strings that occur twice in ``texts``."""
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    ends = np.flatnonzero(data == 255)
    at = np.arange(len(data))
    start_of = np.concatenate([[0], ends[:-1] + 1])
    owner = np.searchsorted(ends, at)
    starts = np.flatnonzero((match_reach(data) - at >= min_bytes) & (at + min_bytes <= ends[owner]))
    if not len(starts):
        return []
    new = np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(owner[starts]) > 0)])
    first, last = starts[new], starts[np.concatenate([new[1:], [True]])]
    of = owner[first]
    return list(zip(of.tolist(), (first - start_of[of]).tolist(), (last - start_of[of] + min_bytes).tolist()))


def match_contexts(batches: Iterator[pd.DataFrame], min_bytes: int) -> Iterator[pd.DataFrame]:
    """Spans of contexts that come sorted by anchor; an anchor's contexts are kept together."""
    def flush(rows: pd.DataFrame) -> pd.DataFrame:
        spans = repeated_spans(rows["bytes"].tolist(), min_bytes)
        of = [s[0] for s in spans]
        return pd.DataFrame({"context": rows["context"].to_numpy()[of], "start": [s[1] for s in spans],
                             "end": [s[2] for s in spans]})

    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        # An anchor belongs to the chunk in which it begins.
        before = rows["bytes"].str.len().cumsum().groupby(rows["anchor"]).transform("first")
        chunks = [chunk for _, chunk in rows.groupby(before // CHUNK_BYTES)]
        yield from map(flush, chunks[:-1])
        waiting = chunks[-1]
    if waiting is not None:
        yield flush(waiting)


def window_hashes(data: bytes, min_bytes: int) -> list[int]:
    part = np.frombuffer(data, np.uint8)
    at = np.arange(len(part) - min_bytes + 1)
    return RollingHash(part)(at, at + min_bytes).view(np.int64).tolist()


def without_spans(text: str, spans: list) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of the text's bytes, and the runs removed: the spans in order, joined where they touch."""
    data, removed = text.encode(), []
    for start, end in sorted(spans):
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    starts, ends = [0, *(end for _, end in removed)], [*(start for start, _ in removed), len(data)]
    return b"".join(data[a:b] for a, b in zip(starts, ends)), removed


def remove_repeated_bytes(documents: DataFrame, min_bytes: int = 400, max_contexts: int = 1500) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the remaining bytes) and removed
    (array of start, end of the removed runs, in bytes of the original)."""
    ship_package(documents.sparkSession)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    cut_up = F.udf(lambda text: contexts(text, min_bytes),
                   "array<struct<anchor:bigint,context:bigint,start:int,end:int>>", useArrow=False)
    places = stored(texts.where(F.octet_length("text") >= min_bytes)
                    .select("doc_id", F.explode(cut_up("text")).alias("c")).select("doc_id", "c.*"), "contexts")
    distinct = stored(places.groupBy("anchor", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("at")), "distinct-contexts")
    crowds = stored(distinct.groupBy("anchor").agg(F.count("*").alias("members")).where("members > 1"), "shared-anchors")

    def cut_out(text: str, wanted: list) -> list[tuple[int, int, bytes]]:
        data = text.encode()
        return [(anchor, context, data[start:end]) for anchor, context, start, end in wanted]

    take = F.udf(cut_out, "array<struct<anchor:bigint,context:bigint,bytes:binary>>", useArrow=False)
    wanted = (distinct.join(crowds, "anchor").groupBy("at.doc_id")
              .agg(F.collect_list(F.struct("anchor", "context", "at.start", "at.end")).alias("wanted")))
    unsure = stored(texts.join(wanted, "doc_id").select(F.explode(take("text", "wanted")).alias("c")).select("c.*")
                    .join(crowds, "anchor"), "compared-contexts")
    spans = (unsure.where(F.col("members") <= max_contexts).select("anchor", "context", "bytes")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(lambda batches: match_contexts(batches, min_bytes), "context bigint, start int, end int"))
    hashed = F.udf(lambda data: window_hashes(data, min_bytes), "array<bigint>", useArrow=False)
    windows = unsure.where(F.col("members") > max_contexts).select(
        "context", F.posexplode(hashed("bytes")).alias("start", "window"))
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    crowded = windows.join(twice, "window").select("context", "start", (F.col("start") + min_bytes).alias("end"))
    whole = distinct.where("n > 1").select("context", F.lit(0).alias("start"), (F.col("at.end") - F.col("at.start")).alias("end"))
    covered = stored(spans.union(crowded).union(whole), "repeated-parts").withColumnsRenamed({"start": "from", "end": "to"})

    removed = (places.select("doc_id", "context", "start").join(covered, "context").groupBy("doc_id")
               .agg(F.collect_list(F.struct((F.col("start") + F.col("from")).alias("start"),
                                            (F.col("start") + F.col("to")).alias("end"))).alias("spans")))
    cut = F.udf(without_spans, "kept binary, removed array<struct<start:int,end:int>>", useArrow=False)
    none = F.lit([]).cast("array<struct<start:int,end:int>>")
    n_bytes = F.octet_length("text").cast("long")
    return (texts.join(removed, "doc_id", "left").withColumn("cut", cut("text", F.coalesce("spans", none)))
            .select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
                    F.size("cut.removed").cast("long").alias("n_spans"), "cut.kept", "cut.removed"))
