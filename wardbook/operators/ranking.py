"""Ranking and row numbering without moving all rows of a key, or of the table, into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.joins import lookup_join
from wardbook.operators.skew import find_hot_keys, estimate_num_partitions
from wardbook.storage.scratch import stash


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so a hot key
    shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire row with the highest ``order_by`` values for each key, preserving its nulls."""
    return get_top_n_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, "_place"
    ).drop("_place")


def get_latest_range_partitioned(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but range-partition the result by key in the same single shuffle.

    Only hot-key rows are sorted and deduplicated before that shuffle. ``df`` is evaluated several times.
    """
    hot_keys = find_hot_keys(df, keys)
    num_partitions = estimate_num_partitions(df.sparkSession, df.count())
    if hot_keys.hashes:
        df = df.filter(~hot_keys.is_hot()).union(
            get_latest_per_key(df.filter(hot_keys.is_hot()), keys, order_by)
        )
    return get_latest_per_key(
        df.repartitionByRange(num_partitions, *keys), keys, order_by
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a global row number, starting at 1. ``order_by`` must have no ties.

    Each range partition is sorted and numbered locally, then offset by the row count of the preceding partitions. The
    numbered rows are materialized in between, because recomputing them could produce different range boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = stash(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    preceding_count = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
    offsets = (
        numbered.groupBy("_range")
        .agg(F.count("*").alias("size"), F.min("_counter").alias("first_counter"))
        .select(
            "_range", (preceding_count + 1 - F.col("first_counter")).alias("_offset")
        )
    )
    return (
        lookup_join(numbered, offsets, ["_range"])
        .withColumn(rank_col, F.col("_counter") + F.col("_offset"))
        .drop("_range", "_counter", "_offset")
    )
