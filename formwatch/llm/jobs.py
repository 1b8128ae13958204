"""The text jobs with their production parameters, each over its whole input table.

Every function takes a session and the folder that holds the tables (``documents``,
``pages``, ``labels``, ``benchmark``, ``embeddings`` as Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwatch.llm import bpe, warc
from formwatch.llm.common import shared_folder
from formwatch.llm.exact_dedup import DigestIndex
from formwatch.llm.hard_negatives import mine_hard_negatives
from formwatch.llm.license_scan import NOTICES, scan_licenses
from formwatch.llm.mixing import mix_sources
from formwatch.llm.near_dedup import near_duplicates
from formwatch.llm.passages import remove_repeated_passages
from formwatch.llm.quality import score_quality
from formwatch.llm.ranked_search import search_documents
from formwatch.llm.repeated_bytes import remove_repeated_bytes
from formwatch.llm.secret_scan import scan_secrets
from formwatch.sources.readers import read_table

BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_path() -> str:
    """The tokenizer of the token jobs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in every document: counts per kind and the spans, as text and digest."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = scan_secrets(read_table(spark, base_dir, "documents"))
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select("doc_id", *map(count, BASE_SECRETS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and digest both."""
    tokenizer = bpe.read_tokenizer(tokenizer_path())
    texts = read_table(spark, base_dir, "documents").select("doc_id", "text")
    done = bpe.decode(bpe.encode(texts, tokenizer).select("doc_id", "ids"), tokenizer)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index every document by its text and tell which copy stays."""
    return DigestIndex.new(spark).add(read_table(spark, base_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are at least 80% alike."""
    return near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, for sources weighted 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, base_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return remove_repeated_passages(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of good quality and verdict for every document."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def web_archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and read all records back by way of the index."""
    folder = shared_folder(spark, "web-archive")
    directory = warc.write_archives(read_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(directory, folder).drop("url", "payload")


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the bytes that a repeated string of 400 bytes covers."""
    done = remove_repeated_bytes(read_table(spark, base_dir, "documents"))
    return done.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names: where the short notices stand, and all labels found."""
    found = scan_licenses(read_table(spark, base_dir, "documents"))
    notices = F.filter("places", lambda p: p["label"].isin(*(t.label for t in NOTICES)))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.withColumn("notices", notices).select(
        "doc_id", "n_words", F.size("notices").cast("long").alias("n_base"),
        F.array_min("notices")["start"].cast("long").alias("first_word"),
        F.array_max("notices")["start"].cast("long").alias("last_word"),
        labels(F.col("notices")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["likeness"])), F.lit(0.0)).alias("score"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, among all documents."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with a seventh of the labels moved on by one."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", noisy)
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
