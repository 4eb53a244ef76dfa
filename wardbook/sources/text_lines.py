"""Read text files as numbered lines without forcing a whole file through a single task.

A producer that writes a large file in parallel may deliver it in parts: the single file in the directory
``file_name=NAME/first_line=N`` is treated as the lines of ``NAME`` starting at line ``N``.
"""

from __future__ import annotations

import re
from contextlib import AbstractContextManager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.session import temporary_defaults
from wardbook.storage import files

# Spark's default open cost of 4 MB per file skews partition packing, putting all the larger extracts in the first task.
EVEN_SPLIT_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

# Hidden marker and metadata files that writers and file systems create alongside the data.
_MARKER_FILE = re.compile(r"_SUCCESS|_(started|committed)_\d+|\..*\.crc|\.DS_Store")
_FILE_PART_PATTERN = r"/file_name=([^/]*)/first_line=(\d+)/[^/]+$"


class MissingInputError(FileNotFoundError):
    """Raised when a required input has no files, or only empty ones."""


class InvalidInputError(ValueError):
    """Raised when an input cannot be loaded as is and a partial load would produce an incorrect table."""


def open_text(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame | None:
    """Read a file, directory or glob as ``line_text`` rows for :func:`number_lines`, or return ``None`` if there are none.

    Lines end in LF, CR or CRLF unless ``line_separator`` is set.
    """
    _reject_hidden_files(spark, path)
    try:
        text_df = spark.read.text(path, lineSep=line_separator)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return None if text_df.isEmpty() else _with_file_metadata(text_df)


def require_text(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Like :func:`open_text`, but raise :class:`MissingInputError` if the input is missing or empty."""
    text_df = open_text(spark, path, line_separator)
    if text_df is None:
        raise MissingInputError(f"there are no files, or only empty ones, at {path}")
    return text_df


def stream_text(
    spark: SparkSession,
    path: str,
    line_separator: str | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Like :func:`open_text`, but stream files from a directory. A micro-batch always contains whole files or parts."""
    _reject_hidden_files(spark, path)
    reader = (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else spark.readStream
    )
    return _with_file_metadata(reader.text(path, lineSep=line_separator))


def fixed_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits balanced and identical across reads within the context, even if the executor count changes."""
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    return temporary_defaults(spark, EVEN_SPLIT_SETTINGS | partition_settings)


def number_lines(text_df: DataFrame) -> DataFrame:
    """Convert the unshuffled output of a reader in this module to ``file_name``, ``line_no`` and ``line_text``.

    A first pass counts the lines per split to derive its starting line number, so no lines are copied or shuffled.
    Evaluate the result within :func:`fixed_splits`, because a later read with different splits fails.
    """
    split_keys = {
        "task": F.spark_partition_id(),
        "split": F.xxhash64("file_path", "split_start", "split_length"),
    }
    indexed_df = text_df.withColumns(
        {**split_keys, "counter": F.monotonically_increasing_id()}
    )

    part_name, part_start = (
        F.regexp_extract("file_path", _FILE_PART_PATTERN, group) for group in (1, 2)
    )
    file_name = F.when(
        part_start == "", F.substring_index("file_path", "/", -1)
    ).otherwise(_percent_decode(part_name))
    preceding_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("size")
    first_line = F.coalesce(part_start.try_cast("bigint"), F.lit(1)) + preceding_lines
    splits_df = (
        indexed_df.groupBy(*split_keys, "file_path", "split_start")
        .agg(F.count("*").alias("size"), F.min("counter").alias("first_counter"))
        .withColumns(
            {"file_name": _percent_decode(file_name), "first_line": first_line}
        )
        .drop("file_path", "split_start")
    )

    line_offset = F.col("counter") - F.col("first_counter")
    line_no = F.when(
        line_offset.between(0, F.col("size") - 1), F.col("first_line") + line_offset
    ).otherwise(
        F.raise_error(
            "the files have changed, or were cut into other splits, since their lines were counted"
        )
    )
    return lookup_join(indexed_df, splits_df, list(split_keys)).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _reject_hidden_files(spark: SparkSession, path: str) -> None:
    """Fail on data files prefixed with ``_`` or ``.``. Spark silently skips them, which would lose a whole extract."""
    hidden_files = [
        name
        for name in files.list_hidden_files(spark, path)
        if not _MARKER_FILE.fullmatch(name)
    ]
    if hidden_files:
        raise InvalidInputError(
            f"Spark cannot read {', '.join(sorted(hidden_files))} at {path}; rename or remove them"
        )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_block_length AS split_length",
        "value AS line_text",
    )


def _percent_decode(name: Column) -> Column:
    """Decode a percent-encoded URI or partition directory name, preserving ``+``, which is literal in both."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
