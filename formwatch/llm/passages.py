"""Remove lines and passages that documents repeat from each other.

Lines are compared whole, however short; empty ones stay.  Passages are compared by windows of words, in lower case and whatever white space is
between them.  A text has too many windows to compare them all, so of every ``SPREAD``
neighbouring ones the one with the smallest hash is taken.  The words alone decide that:
a passage gives the same windows wherever it was pasted, also into the middle of a line.
Every repeated passage of at least ``min_words`` words is found, and all of it is removed but
for less than ``SPREAD`` words at either end.  Inside lines, repeats shorter than a window
(``min_words - SPREAD + 1`` words) stay; those in between may go.

Of equal units the earliest one (smallest doc_id, then position) stays; the others are
removed.  Null counts as empty text; a document without repeats keeps its text as it is.
Other columns are ignored."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import ship_package, stored, text_or_empty

SPREAD = 6
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ hashes >> np.uint64(33)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of values; a run ends where the next one starts."""
    powers, inverse = (np.cumprod(np.full(len(values), f, np.uint64)) for f in (FACTOR, INVERSE))
    return mixed(np.add.reduceat(values * powers, starts) * inverse[starts])


def repeatable_units(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the text's lines and of the windows that stand for its passages."""
    # U+0130 is the one letter whose lower case is longer.
    codes = np.frombuffer(text.replace("\u0130", "i").lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = (codes == 32) | (codes >= 9) & (codes <= 13)
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return (np.empty(0, np.int64),) * 3
    words = run_hashes(np.where(space, np.uint64(0), codes), starts)
    breaks = np.flatnonzero(codes == 10) + 1
    line_of_word = np.searchsorted(breaks, starts, side="right")
    first_words = np.flatnonzero(np.diff(line_of_word, prepend=-1))
    line, bounds = line_of_word[first_words], np.concatenate([[0], breaks, [len(codes)]])
    # Lines and windows have different hashes, so that each is compared with its like only.
    lines = mixed(~run_hashes(words, first_words)).view(np.int64), bounds[line], bounds[line + 1]
    if len(words) < min_words:
        return lines
    width = min_words - SPREAD + 1
    n = len(words) - width + 1
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(FACTOR) + words[i:i + n]
    windows = mixed(windows)
    # A window is taken if it is the smallest of any SPREAD neighbours.
    least = np.min([windows[i:n - SPREAD + 1 + i] for i in range(SPREAD)], axis=0)
    around = np.pad(least, SPREAD - 1)
    taken = np.flatnonzero(windows == np.max([around[i:i + n] for i in range(SPREAD)], axis=0))
    ends = ends + (np.append(codes, 0)[ends] == 32)
    passages = windows[taken].view(np.int64), starts[taken], ends[taken + width - 1]
    return tuple(np.concatenate(both) for both in zip(lines, passages))


def without_spans(text: str, spans: list[tuple[int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text without the given spans, and these in order, joined where they touch."""
    removed: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(end, removed[-1][1])
        else:
            removed.append((start, end))
    starts, ends = [0, *(end for _, end in removed)], [*(start for start, _ in removed), len(text)]
    return "".join(text[a:b] for a, b in zip(starts, ends)), removed


def remove_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """doc_id, text (what is kept), removed (array of start, end in the original, in code
    points) and n_removed (code points) for every document."""
    if min_words < 2 * SPREAD:
        raise ValueError(f"min_words must be at least {2 * SPREAD}")
    ship_package(documents.sparkSession)

    def list_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [repeatable_units(text, min_words) for text in batch["text"].to_pylist()]
            if units:
                ids = batch["doc_id"].take(pa.array(np.repeat(np.arange(len(units)), [len(u[0]) for u in units])))
                hashes, starts, ends = (np.concatenate(x) for x in zip(*units))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), ids, pa.array(starts.astype(np.int32)),
                                                  pa.array(ends.astype(np.int32))], ["hash", "doc_id", "start", "end"])

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(list_units, f"hash bigint, doc_id {id_type}, start int, end int")
    repeated = stored(found.groupBy("hash").agg(F.min(F.struct("doc_id", "start", "end")).alias("earliest"),
                                                F.count("*").alias("n")).where("n > 1").select("hash", "earliest"),
                      "repeated-units")
    # A unit that overlaps its own earliest copy goes only from where that one ends.
    begin = F.when(F.col("doc_id") == F.col("earliest.doc_id"), F.greatest("start", "earliest.end")).otherwise(F.col("start"))
    repeats = (found.join(repeated, "hash").where(F.struct("doc_id", "start") != F.struct("earliest.doc_id", "earliest.start"))
               .select("doc_id", begin.alias("start"), "end").where("start < end")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats")))
    spans = "array<struct<start:int,end:int>>"
    cut = F.udf(without_spans, f"text string, removed {spans}", useArrow=False)
    return (texts.join(repeats, "doc_id", "left")
            .withColumn("cut", cut("text", F.coalesce("repeats", F.lit([]).cast(spans))))
            .select("doc_id", "cut.text", "cut.removed")
            .withColumn("n_removed", F.aggregate("removed", F.lit(0).cast("long"),
                                                 lambda n, s: n + s["end"] - s["start"])))
