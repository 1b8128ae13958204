"""Secret scans with a trigram index.

Each rule's pattern is turned into a Boolean trigram query: an OR over the strings it must
contain of the AND of their trigrams.  An inverted index holds, for each trigram that any
query asks for, the documents that contain it (in lower case).  A rule is verified only
on documents whose postings satisfy its query; a rule without mandatory trigrams, such as
long hexadecimal runs, is verified on all.

Null counts as empty text.  Positions are code points, the end is exclusive."""

from __future__ import annotations

import re._parser as patterns
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import stored, text_or_empty

CHUNK_PARTS = 256


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches of ``pattern`` whose group
    ``group`` (0: the whole match) has at least ``min_chars`` characters."""
    kind: str
    pattern: str
    min_chars: int
    group: int = 0


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings, from each of which every match contains one.

    Optional parts double the alternatives; classes and repeats end a string."""
    found: list[set[str]] = []

    def walk(nodes, heads: set[str]) -> set[str]:
        """The strings that the text may end with so far; finished ones go to ``found``."""
        for op, value in nodes:
            name = str(op)
            if name == "LITERAL":
                heads = {h + chr(value).lower() for h in heads}
            elif name == "SUBPATTERN":
                heads = walk(value[3], heads)
            elif name == "BRANCH":
                tails = [exact(branch) for branch in value[1]]
                if None in tails:
                    found.append(heads)
                    heads = {""}
                else:
                    heads = {h + t for h, t in product(heads, set().union(*tails))}
            elif name == "MAX_REPEAT" and value[:2] == (0, 1) and (tail := exact(value[2])):
                heads = heads | {h + t for h, t in product(heads, tail)}
            else:
                found.append(heads)
                heads = {""}
        return heads

    def exact(nodes) -> set[str] | None:
        """All strings that the nodes match, or None when they aren't a few fixed ones."""
        before = len(found)
        heads = walk(nodes, {""})
        if len(found) > before:
            del found[before:]
            return None
        return heads

    found.append(walk(patterns.parse(pattern), {""}))
    return [strings for strings in found if strings and all(len(s) >= 3 for s in strings)]


def trigrams(text: str) -> list[str]:
    return sorted({text[i:i + 3] for i in range(len(text) - 2)})


def trigram_query(rule: Rule) -> list[list[list[str]]]:
    """AND over strings' sets, OR within a set, AND over a string's trigrams; empty: scan fully."""
    return [[trigrams(s) for s in sorted(strings)] for strings in mandatory_strings(rule.pattern)]


def build_index(documents: DataFrame, grams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given trigrams in lower-cased text."""
    lowered = documents.select("doc_id", F.lower(text_or_empty()).alias("lowered"))
    return lowered.select("doc_id", F.explode(F.array_compact(F.array(
        *(F.when(F.contains("lowered", F.lit(g)), F.lit(g)) for g in grams)))).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect postings: the kinds whose trigram query a document satisfies."""
    held = F.collect_set("trigram")

    def satisfied(rule: Rule) -> Column:
        each = [reduce(Column.__or__, (F.size(F.array_except(F.lit(grams), F.col("held"))) == 0 for grams in strings))
                for strings in trigram_query(rule)]
        return reduce(Column.__and__, each)

    kinds = F.array_compact(F.array(*(F.when(satisfied(r), F.lit(r.kind)) for r in rules)))
    return (index.groupBy("doc_id").agg(held.alias("held")).select("doc_id", kinds.alias("kinds"))
            .where(F.size("kinds") > 0))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule as an array of (start, order, end, kind).

    ``split`` gives the text between matches and ``regexp_extract_all`` the matches
    themselves; their lengths add up to the positions.  Spans are gathered in chunks, as each
    step copies the array that it adds to: the work would grow with the square of the matches."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.lit([]).cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.min_chars,
                                                F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def chunk(all_parts: Column, i: Column) -> Column:
        """Length and spans of one chunk of parts, counted from the chunk's start."""
        return F.aggregate(F.slice(all_parts, i * CHUNK_PARTS + 1, CHUNK_PARTS), F.struct(F.lit(0).alias("at"), none.alias("spans")), step)

    def append(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["order"].alias("order"), (s["end"] + state["at"]).alias("end"), s["kind"].alias("kind")))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["chunks"], F.array(moved)).alias("chunks"))

    # The outer array of one element names the parts, so that they are computed once.
    chunks = F.transform(F.array(parts), lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / CHUNK_PARTS).cast("int")), lambda i: chunk(p, i)))[0]
    found = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array(none).alias("chunks")), append,
                        lambda state: F.flatten(state["chunks"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and spans (array of start, order, end, kind, sorted) for every document."""
    indexed = tuple(r for r in rules if trigram_query(r))
    grams = sorted({g for r in indexed for strings in trigram_query(r) for s in strings for g in s})
    found = stored(candidates(stored(build_index(documents, grams), "trigram-index"), indexed), "secret-candidates")
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(found, "doc_id", "left")
    each = [F.when(F.array_contains("kinds", r.kind), spans(F.col("text"), r, i)).otherwise(F.lit([]))
            if r in indexed else spans(F.col("text"), r, i) for i, r in enumerate(rules)]
    return texts.select("doc_id", F.array_sort(F.concat(*each)).alias("spans"))
