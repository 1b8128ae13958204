"""Licence scans, ranked search and hard negatives against plain restatements of their rules.

All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from formwatch.llm import hard_negatives, ranked_search
from formwatch.llm.hard_negatives import CoverTree, mine_hard_negatives
from formwatch.llm.license_scan import NOTICES, TEMPLATES, Template, scan_licenses
from formwatch.llm.ranked_search import BallTree, Vectors, search_documents
from pyspark.sql import functions as F

SYLLABLES = "an ber co de el fi go hu in jo ka lu mo na öl pi".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=1 + int(rng.expovariate(1)))) for _ in range(words))


def lower(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text or "")


TEXTS = [None, "", " .\n", "cc", "by cc", "CC-BY", "cc by cc by-NC 4.0; All rights\nreserved", "GNU General Public License",
         "general public general public license", "Released under the MIT License.", "ALL RIGHTS", "all Rights reserved " * 400,
         "by " * 3000 + "cc by", "Licensed under the Apache License, Version 2.0", "Éall rights reserved", "x_all rights_reserved",
         "redistribution and use in source and binary forms, modified, are permitted", prose(1, 5000) + " cc by", "İ CC BY", "🙂cc by"]


@pytest.fixture(scope="module")
def licensed(spark):
    """The texts twice, with columns whose names the scan uses inside as well."""
    return spark.createDataFrame([(i, t, "x", [1], 2) for i, t in enumerate(TEXTS * 2)],
                                 "doc_id bigint, text string, words string, places array<int>, template int")


def test_places_of_short_notices(licensed):
    got = {r["doc_id"]: r for r in scan_licenses(licensed).collect()}
    assert len(got) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        for notice in TEMPLATES:
            if notice.phrases:
                continue
            want = [at for at in range(len(words)) if words[at:at + len(notice.words)] == notice.words]
            assert [p["start"] for p in got[i]["places"] if p["label"] == notice.label] == want, (i, notice)
        assert got[i]["n_words"] == len(words)
    assert NOTICES == TEMPLATES[:len(NOTICES)]


def test_template_counts_when_its_mandatory_phrases_stand_in_place(spark):
    template = Template("demo", "you may copy this file if you keep this note", ("may copy", "keep this note"))
    rows = ["You may copy this file if you keep this note", "you may copy that text if you keep this note",
            "you may copy this file if you also keep this note", "may copy this file if you keep this note"]
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = {r["doc_id"]: [(p["start"], round(p["likeness"], 3)) for p in r["places"]] for r in scan_licenses(texts, (template,)).collect()}
    assert got == {0: [(0, 1.0)], 1: [(0, 0.8)], 2: [], 3: []}


def best_documents(texts: dict, queries: dict, k: int) -> list[tuple]:
    terms = {d: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t)) for d, t in texts.items()}
    terms = {d: Counter(lower(w) for w in t) for d, t in terms.items() if t}
    n_docs, n_terms = len(terms), sum(t.total() for t in terms.values())
    df = Counter(w for t in terms.values() for w in t)
    found = []
    for q, text in queries.items():
        asked = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
        scores = []
        for d, counts in terms.items():
            m = 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m))
                        for w in asked if counts[w])
            if score > 0:
                scores.append((-score, d))
        found += [(q, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("per_block", [1000, 4])
def test_search_equals_scoring_every_document(spark, monkeypatch, per_block):
    texts = {i * 3: prose(i % 150, 5 + i % 90) for i in range(600)} | {1: None, 2: "", 4: "...", 5: prose(7, 20_000), 7: "AN an Öl öl"}
    queries = {i: prose(1000 + i, 12) for i in range(9)} | {20: None, 21: "zzz", 22: texts[30], None: "an BER"}
    documents = spark.createDataFrame([(d, t, 1, "x") for d, t in texts.items()], "doc_id bigint, text string, n int, terms string")
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries.items()] + [(21, "zzz", 2)], "item_id int, text string, rank int")
    got = search_documents(documents.repartition(3), asked, k=10, queries_per_block=per_block)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(best_documents(texts, queries, 10), key=str)


def test_search_without_documents_or_queries(spark):
    texts = spark.createDataFrame([(1, "an"), (2, None)], "doc_id bigint, text string")
    asked = texts.withColumnRenamed("doc_id", "item_id")
    assert search_documents(texts.limit(0), asked).count() == 0
    assert search_documents(texts, asked.limit(0)).count() == 0
    assert search_documents(texts.where("text is null"), asked).count() == 0


def test_ball_tree_skips_subtrees_and_still_finds_the_best():
    """Documents about separate subjects: a query about one of them leaves the others' leaves unread."""
    rng = np.random.default_rng(5)
    rows = [(s * 20 + np.arange(8), rng.integers(900, 1000, 8)) for s in range(10) for _ in range(200)]
    part = Vectors(np.arange(2000), np.arange(2001) * 8, np.concatenate([t for t, _ in rows]), np.concatenate([v for _, v in rows]))
    tree, terms, weights, dense = BallTree(part, 200), np.array([60, 61, 65]), np.array([5000, 300, 900]), np.zeros(200, np.int64)
    dense[terms] = weights
    read = []
    for node, leaf in tree.leaves.items():
        tree.leaves[node] = type("Read", (), {"times": lambda self, d, leaf=leaf: (read.append(1), leaf.times(d))[1], "ids": leaf.ids})()
    best = []
    tree.search(terms, weights, dense, 5, 1, best)
    scores = part.times(dense)
    assert sorted((-s, -d) for s, d in best) == sorted(zip(-scores, range(2000)))[:5]
    assert len(read) < len(tree.leaves) / 2


def hard_pairs(rows: list[tuple], k: int = 5) -> list[tuple]:
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, v in usable:
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in usable if i != anchor)
        for s, positive, _ in [x for x in scores if x[2] == label][:k]:
            fitting = [(t, i) for t, i, other in scores if other != label and 80 * -s <= 100 * -t <= 100 * -s][:k]
            found += [(anchor, positive, rank, i, -s, -t) for rank, (t, i) in enumerate(fitting, 1)]
    return sorted(found)


@pytest.mark.parametrize("per_block", [5000, 2])
def test_hard_negatives_equal_comparing_all_rows(spark, per_block):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in centers[i % 6] + rng.normal(size=8) * 0.1], int(rng.integers(0, 3))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(150)]  # copies of an anchor
    rows += [(2000, [0.0] * 8, 1), (2001, [], 1), (2002, None, 1), (2003, [1.0, None], 1), (2004, [float("nan")] * 8, 0),
             (2005, [float("inf")] * 8, 0), (2006, rows[5][1], None), (2100, [1.0, 2.0], 2), (2200, [-x for x in rows[0][1]], 2)]
    table = spark.createDataFrame([(*r, 1.0, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, length double, number string")
    got = mine_hard_negatives(table.repartition(4), F.col("vec_id") % 100 == 0, anchors_per_block=per_block)
    assert sorted(map(tuple, got.collect())) == hard_pairs(rows)
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    assert mine_hard_negatives(table.where("vec_id = 0"), F.col("vec_id") % 100 == 0).count() == 0


def test_very_large_components_do_not_fail(spark):
    table = spark.createDataFrame([(i, [3e38, float(i)], i % 2) for i in range(4)], "vec_id bigint, embedding array<float>, label int")
    found = mine_hard_negatives(table, F.col("vec_id") % 100 == 0).collect()
    assert {r["negative_score"] for r in found} == {hard_negatives.LARGEST} and len(found) == 2


def test_cover_tree_bounds_hold_and_leave_far_groups_out():
    rng = np.random.default_rng(3)
    rows = np.concatenate([rng.normal(size=8) * 1000 + rng.normal(size=(200, 8)) * 20 for _ in range(10)]).astype(np.int64)
    tree = CoverTree(np.arange(2000), rows)
    lows, highs = tree.bounds(rows[3])
    assert len(tree.leaves) > 5 and sum(len(m) for m in tree.leaves.values()) == 2000
    for node, members in tree.leaves.items():
        scores = rows[members] @ rows[3]
        assert lows[node] <= scores.min() and scores.max() <= highs[node]
    assert np.mean([highs[n] < (rows @ rows[3]).max() * 0.8 for n in tree.leaves]) > 0.5


def test_document_batches_are_cut_to_a_bounded_size(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(ranked_search, "ENTRIES_PER_TREE", 10)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "n": [4] * 20, "terms": [[0, 1, 2][:i % 4] for i in range(20)],
                                        "tfs": [[1, 1, 1][:i % 4] for i in range(20)]})
    parts = list(ranked_search.vectors(batch, 20, 80))
    ids = defaultdict(int)
    for part in parts:
        assert len(part.terms) <= 13
        for i in part.ids:
            ids[int(i)] += 1
    assert len(parts) > 1 and ids == {i: 1 for i in range(20) if i % 4}
