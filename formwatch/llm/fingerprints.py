"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

Sections are separated by an empty line, paragraphs by a line break.  A paragraph's node
is the SHA-256 of its text, a section's the SHA-256 of its paragraphs' nodes, and the
root, which is the fingerprint, the SHA-256 of the sections' nodes.  Equal roots mean
equal texts; where roots differ, the first differing branch tells where the edit begins.

Two trees are alike in the share of small pieces (32 code points, cut from the start of
each paragraph) that they have in common, so an edit costs only what it touches, also
in a text of one paragraph.  Null counts as empty; two empty texts are alike (1.0).
Everything is a column expression: no shuffle and no Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 32


def merkle_tree(text: Column, piece_chars: int = PIECE_CHARS) -> Column:
    """root, sections and paragraphs (digests in order) and pieces (distinct 64-bit hashes)."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), lambda p: F.sha2(p, 256))
    sections = F.transform(F.split(text, "\n\n"), lambda s: F.sha2(
        F.array_join(F.transform(F.split(s, "\n"), lambda p: F.sha2(p, 256)), " "), 256))
    pieces = F.array_distinct(F.transform(
        F.regexp_extract_all(text, F.lit(f".{{1,{piece_chars}}}"), F.lit(0)), lambda piece: F.xxhash64(piece)))
    return F.struct(F.sha2(F.array_join(sections, " "), 256).alias("root"), sections.alias("sections"),
                    paragraphs.alias("paragraphs"), pieces.alias("pieces"))


def likeness(a: Column, b: Column) -> Column:
    """Share of pieces that two trees have in common, from 0 to 1; 1 for equal texts."""
    n = F.size(a["pieces"]) + F.size(b["pieces"])
    shared = 2.0 * F.size(F.array_intersect(a["pieces"], b["pieces"])) / n
    return F.when(a["root"] == b["root"], 1.0).when(n == 0, 0.0).otherwise(shared)


def first_change(a: Column, b: Column) -> Column:
    """Number (from 0) of the first paragraph that differs between two trees; null if none does."""
    differs = F.transform(F.arrays_zip(a["paragraphs"].alias("x"), b["paragraphs"].alias("y")),
                          lambda p: ~p["x"].eqNullSafe(p["y"]))
    return F.nullif(F.array_position(differs, True), F.lit(0)) - 1


def fingerprint_versions(versions: DataFrame) -> DataFrame:
    """Compare each text with its edited version and with the text that follows it.

    Takes doc_id, text, edited_text and next_text.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    first_changed_paragraph."""
    trees = versions.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("tree"), merkle_tree(F.col("edited_text")).alias("edited_tree"),
        merkle_tree(F.col("next_text")).alias("next_tree"))
    tree, edited = F.col("tree"), F.col("edited_tree")
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", tree["root"].alias("fingerprint"),
        edited["root"].alias("edited_fingerprint"), likeness(tree, edited).alias("near_edited"),
        likeness(tree, F.col("next_tree")).alias("near_next"),
        first_change(tree, edited).alias("first_changed_paragraph"))
