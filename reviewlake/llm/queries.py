"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.config import new_run_dir
from reviewlake.llm import (
    decontamination, importance_sampling, language_scoring, line_dedup, near_dedup, ngram_join, packing, page_text,
    personal_data, quality_rules, token_counts, token_files,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BROADCAST_ROWS = 1_000_000  # ids of good documents go to all tasks up to here


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the rest."""
    good = (spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
            .select("doc_id", F.lit(True).alias("target")).distinct())
    docs = documents(spark, folder).select("doc_id", "text")
    if good.count() <= BROADCAST_ROWS:
        return language_scoring.score(docs.join(F.broadcast(good), "doc_id", "left"))
    # the texts are read several times, but cross the network for their labels only once
    path, marked = new_run_dir(spark, "marked"), docs.join(good, "doc_id", "left")
    marked.write.parquet(path)
    return language_scoring.score(spark.read.schema(marked.schema).parquet(path))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = personal_data.sanitise(documents(spark, folder).select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "term")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    numbers = [number(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *numbers, F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list what they hold per document."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, tokenizer_file(WORD_TOKENIZER), end_id=2)
    return token_files.with_checksum(token_files.read_token_files(spark, path))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose shingle set is 85 % shared with another's."""
    return near_dedup.near_duplicates(documents(spark, folder), percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 4096."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file(WORD_TOKENIZER))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    counted = token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), tokenizer_file(BYTE_TOKENIZER))
    return counted.drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality metrics and verdict for every document."""
    judged = quality_rules.judge(documents(spark, folder).select("doc_id", "text", "lang"))
    return judged.select("doc_id", *quality_rules.METRICS, "base_failed", "kept", "character_distance", "word_distance")


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat earlier ones."""
    return line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def sampled_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the 5 % drawn by it."""
    return importance_sampling.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose runs of four words are 85 % shared with another's."""
    return ngram_join.join_similar(documents(spark, folder), percent=85, size=4)
