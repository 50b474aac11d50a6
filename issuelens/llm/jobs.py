"""Training-data jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm import (
    bytebpe,
    centroids,
    decontaminate,
    html_text,
    jaccard_join,
    license_scan,
    passages,
    personal_data,
    quality_rules,
    resampling,
    secret_scan,
    substring_dedup,
    tokenfiles,
)
from issuelens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_text() -> str:
    """The tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return bytebpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.similar_groups(spark, read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text."""
    return decontaminate.benchmark_overlap(
        spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier."""
    documents = read_table(spark, data_dir, "documents")
    return substring_dedup.remove_repeats(spark, documents).drop("kept")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of each document's ids in the packed token files."""
    documents = read_table(spark, data_dir, "documents")
    stored = tokenfiles.stored_tokens(spark, documents, tokenizer_text())
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return token_rows(read_table(spark, data_dir, "documents")).drop("ids")


def token_rows(documents: DataFrame) -> DataFrame:
    """The token ids of each document, with digests of them and of the text they decode to."""
    return bytebpe.round_trip(documents, tokenizer_text()).selectExpr(
        "doc_id",
        "ids",
        "cast(length(ids) div 4 as long) as n_tokens",
        "sha2(ids, 256) as ids_sha256",
        "sha2(cast(text as binary), 256) as decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each document and whether the standard policy keeps it."""
    ledger = quality_rules.ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.kept("base")).alias("base_failed"),
        quality_rules.kept("standard").alias("kept"),
        "failures",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every possible credential in the documents, with the forest's verdict."""
    documents = read_table(spark, data_dir, "documents")
    return secret_scan.find_secrets(spark, documents.select("doc_id", F.col("source").alias("path"), "text"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.scan(read_table(spark, data_dir, "documents"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(spark, read_table(spark, data_dir, "documents"))
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{name}")
        for k, name in enumerate(personal_data.KINDS)
    ]
    digest = F.sha2(personal_data.written("base"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.written("spans").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract(read_table(spark, data_dir, "pages"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each vector, with a digest of the cluster's centroid."""
    clustered = centroids.cluster(spark, read_table(spark, data_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clustered.withColumn("centroid_sha256", digest).drop("centroid")


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn to resemble the benchmark texts, with the weights of all documents."""
    drawn = resampling.resample(
        spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without passages of 35 words that occur elsewhere too."""
    left = passages.remove_repeats(spark, read_table(spark, data_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256)).drop("kept")
