"""Licence scans with a positional index of rare words.

A template is a licence's wording with the phrases that must stand in it.  The index holds,
for the rarest word of those phrases, its position in the template.  Which words are rare
is counted over the scanned corpus (inverse document frequency).

1. Each word of a file that is in the index gives places where its templates would begin.
2. Only places stay where the template's next rarest word stands at its own relative position.
3. A place counts if all mandatory phrases stand there in full.

Every mandatory phrase contains the words looked up, so no place is missed, whatever the
counts are.  Everything is one row-wise projection over the texts: nothing is shuffled.

Words are runs of ASCII letters and digits and of anything beyond ASCII, A-Z lower-cased.
Null counts as empty text, a text without words has no places, and repeated texts are
scanned like any other.  Other columns of the input are ignored, whatever their names."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwatch.llm.common import lower_ascii, text_or_empty

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words of a licence, and the phrases in them that must be there (none given: all words)."""
    label: str
    text: str
    phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def keys(self) -> list[tuple[int, list[str]]]:
        """(position in the template, words) of each mandatory phrase."""
        found = []
        for phrase in self.phrases or (self.text,):
            key = phrase.split()
            found.append((next(i for i in range(len(self.words)) if self.words[i:i + len(key)] == key), key))
        return found


# Short notices: the whole phrase is the template.
NOTICES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

TEMPLATES = NOTICES + (
    Template("agpl", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             ("redistribution and use in source and binary forms", "are permitted")),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("lgpl", "lesser general public license"),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mpl", "mozilla public license"),
    Template("unlicense", "free and unencumbered software released into the public domain",
             ("unencumbered software", "public domain")),
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")


def word_rarity(documents: DataFrame, templates: tuple[Template, ...]) -> dict[str, float]:
    """Inverse document frequency of the templates' mandatory words.

    Only these words reach the driver, one number each."""
    vocabulary = sorted({w for t in templates for _, key in t.keys for w in key})
    held = F.array_intersect(words_of(text_or_empty()), F.lit(vocabulary))
    counts = documents.select(F.explode(F.array_append(held, F.lit(None))).alias("word")).groupBy("word").count().collect()
    holders = {r["word"]: r["count"] for r in counts}  # under None: all documents
    return {w: math.log((1 + holders.get(None, 0)) / (1 + holders.get(w, 0))) for w in vocabulary}


def build_index(templates: tuple[Template, ...], rarity: dict[str, float]) -> dict[str, list[tuple]]:
    """word -> (template, its position there, next rarest word, its position there)."""
    index: dict[str, list[tuple]] = {}
    for number, template in enumerate(templates):
        at = sorted((-rarity[w], start + i, w) for start, key in template.keys for i, w in enumerate(key))
        (_, first_at, first), (_, second_at, second) = at[0], at[min(1, len(at) - 1)]
        index.setdefault(first, []).append((number, first_at, second, second_at))
    return index


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """doc_id, n_words and places (array of start, label, likeness; sorted) for every document.

    ``start`` counts words from 0; ``likeness`` is the share of the template's words that
    stand at their position (0 to 1)."""
    index = build_index(templates, word_rarity(documents, templates))
    postings = F.create_map(*(part for word, found in sorted(index.items()) for part in (
        F.lit(word), F.array(*(F.struct(F.lit(number).alias("template"), F.lit(at).alias("at"),
                                        F.lit(other).alias("other"), F.lit(other_at).alias("other_at"))
                               for number, at, other, other_at in found)))))
    wordings = F.array(*(F.struct(
        F.lit(t.label).alias("label"), F.lit(t.words).alias("words"),
        F.array(*(F.struct(F.lit(at).alias("at"), F.lit(key).alias("words")) for at, key in t.keys)).alias("keys"))
        for t in templates))

    def begins(i: Column) -> Column:
        return F.transform(F.element_at(postings, F.get("words", i)), lambda p: F.struct(
            (i - p["at"]).alias("start"), p["template"].alias("template"), p["other"].alias("other"), p["other_at"].alias("other_at")))

    def stands(place: Column) -> Column:
        keys = F.get(wordings, place["template"])["keys"]
        return F.when((place["start"] >= 0) & (F.get("words", place["start"] + place["other_at"]) == place["other"]), F.forall(
            keys, lambda k: F.slice("words", place["start"] + k["at"] + 1, F.size(k["words"])) == k["words"]))

    def described(place: Column) -> Column:
        wording = F.get(wordings, place["template"])
        here = F.slice("words", place["start"] + 1, F.size(wording["words"]))
        same = F.size(F.filter(F.zip_with(here, wording["words"], lambda a, b: a == b), lambda equal: equal))
        return F.struct(place["start"].alias("start"), wording["label"].alias("label"),
                        (same / F.size(wording["words"])).alias("likeness"))

    # The sequence has one place beyond the last word: without words it would run backwards.
    rare = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.get("words", i).isin(*index))
    # Taking the words out of an array keeps the optimizer from splitting the text anew at every use.
    return (documents.select("doc_id", F.explode(F.array(words_of(text_or_empty()))).alias("words"))
            .select("doc_id", "words", rare.alias("rare"))
            .select("doc_id", "words", F.filter(F.flatten(F.transform("rare", begins)), stands).alias("found"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    F.array_sort(F.transform("found", described)).alias("places")))
