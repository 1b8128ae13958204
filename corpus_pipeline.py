"""Prepare a training corpus: drop low-quality documents, exact copies and near copies, mix
the sources to their target weights, and tokenize what is left.

Every stage takes (session, documents, tables folder) and returns a DataFrame; all but the
last return the columns of ``documents``, whatever their names.

What a stage decides is a list of ids, which is joined with the documents by sorting both:
the same plan at every size, with one shuffle of the texts and nothing broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.llm import bpe
from formwatch.llm.common import stored
from formwatch.llm.exact_dedup import DigestIndex
from formwatch.llm.jobs import tokenizer_path
from formwatch.llm.mixing import mix_sources
from formwatch.llm.near_dedup import near_duplicates
from formwatch.llm.quality import score_quality
from formwatch.sources.readers import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"), keep_document=True)
    return scored.where("accepted").select("document.*")


def with_ids(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    return docs.join(stored(ids.select("doc_id"), label).hint("merge"), "doc_id", "left_semi").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return with_ids(docs, DigestIndex.new(spark).add(docs).where("kept"), "ids-without-copies")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return with_ids(docs, near_duplicates(docs).where("kept"), "ids-without-near-copies")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, in whole documents."""
    taken = mix_sources(docs).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("copies"))
    times = stored(taken.where("copies > 0"), "copies")
    rows = docs.select("doc_id", F.struct("*").alias("document")).join(times.hint("merge"), "doc_id")
    return rows.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source and token ids."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.read_tokenizer(tokenizer_path()))
    return encoded.select("doc_id", "source", "ids")


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
