"""Corpus table schemas and DataFrame helpers shared by all text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def clean_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def select_clean_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the cleaned ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), clean_text().alias("text")
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in ``excluded_ids`` with a null-safe anti join, preserving all columns."""
    wrapped = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(
        wrapped,
        excluded_ids.select("doc_id").distinct(),
        ["doc_id"],
        "left_anti",
        null_matches=True,
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``doc_id``."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(row_count))
    return (
        df.filter(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )


def one_in(df: DataFrame, n: int) -> DataFrame:
    """Sample about one in ``n`` documents, for estimates that guide partitioning without affecting results."""
    return df.filter(F.pmod(F.xxhash64("doc_id"), F.lit(n)) == 0)
