"""Queries that run the corpus operators over full tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    decontamination,
    jaccard_join,
    licenses,
    packing,
    quality,
    records,
    repeats,
    url_filter,
)
from wardbook.llm.corpus import read_corpus
from wardbook.llm.tokenizing import resolve_tokenizer_path
from wardbook.storage import scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
)


def is_held_out() -> Column:
    """Return whether a document is in the 20% split whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality labels, excluding the held-out split."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~is_held_out())
        .selectExpr("doc_id", "quality AS label")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document removal counts and a hash of the remaining bytes."""
    return repeats.remove_repeats(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    scored = quality.score_documents(
        docs, quality.train_quality_model(docs, load_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each document piece."""
    sequences = packing.pack_documents(
        read_corpus(spark, data_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return packing.explode_pieces(sequences).drop("tokens")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary records to shared scratch storage, then read back and summarize each record."""
    dataset_dir = scratch.new_scratch_path(spark, "records")
    records.write_records(
        read_corpus(spark, data_dir),
        dataset_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return records.read_records(spark, dataset_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(tokens) AS ids_crc32"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families mentioned in each document."""
    docs = read_corpus(spark, data_dir)
    return licenses.classify_document_licenses(docs, licenses.train_license_model(docs))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, Jaccard similarity of at least 0.8)."""
    return jaccard_join.near_duplicate_components(read_corpus(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host and domain reputation."""
    pages = read_corpus(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages,
        url_filter.fit_reputation_model(url_filter.generate_weak_labels(pages)),
        URL_RULES,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return decontamination.flag_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
