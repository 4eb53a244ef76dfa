"""Skew-aware joins against lookup tables with one or a few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.skew import HotKeys, find_hot_keys, get_shuffle_partitions
from wardbook.storage.scratch import SizedDataFrame, materialize_with_size

BROADCAST_BYTES_CONF = "spark.wardbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

_SALT_COLUMN = "_salt"
_MAX_SALT_BUCKETS = 1_024


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    on: Sequence[str],
    how: str = "left",
    null_matches: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size, handling key skew in ``rows``.

    The lookup is materialized and sized first; pass a ``SizedDataFrame`` to reuse that work across joins. If it fits
    within :func:`get_broadcast_threshold`, it is broadcast and ``rows`` is not shuffled. Otherwise both sides are
    shuffled, hot keys are salted across tasks, and their lookup rows are replicated for each salt.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``null_matches`` enables null-safe key equality.
    """
    sized_lookup = (
        lookup if isinstance(lookup, SizedDataFrame) else materialize_with_size(lookup)
    )
    if sized_lookup.size_in_bytes <= get_broadcast_threshold(rows.sparkSession):
        return _equi_join(rows, F.broadcast(sized_lookup.rows), on, how, null_matches)

    hot_keys = find_hot_keys(rows, _cast_join_keys(rows, sized_lookup.rows, on))
    if not hot_keys.hashes:
        return _equi_join(rows, sized_lookup.rows, on, how, null_matches)
    salted_rows, salted_lookup = _salt(rows, sized_lookup.rows, hot_keys)
    return _equi_join(
        salted_rows, salted_lookup, [*on, _SALT_COLUMN], how, null_matches
    ).drop(_SALT_COLUMN)


def with_group_totals(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, without moving a whole group into one task as a window would.

    The aggregates are broadcast, so ``group_cols`` must have low, bounded cardinality, such as category and age group.
    ``rows`` is evaluated twice; materialize it with ``stash`` first if it is expensive to compute.
    """
    grouped = rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return _equi_join(rows, F.broadcast(grouped), group_cols, "left", null_matches=True)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def _cast_join_keys(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> list[Column]:
    """Cast the join keys to both sides' common types, because equal INT and BIGINT values hash differently."""
    common_schema = rows.select(*on).union(lookup.select(*on)).schema
    return [F.col(key).cast(field.dataType) for key, field in zip(on, common_schema)]


def _salt(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys by input partition id, which spreads even exact duplicates and is stable across task retries."""
    num_salts = min(_MAX_SALT_BUCKETS, get_shuffle_partitions(rows.sparkSession))
    row_salt = F.when(hot_keys.is_hot(), F.spark_partition_id() % num_salts).otherwise(
        0
    )
    lookup_salts = F.sequence(
        F.lit(0), F.when(hot_keys.is_hot(), num_salts - 1).otherwise(0)
    )
    return rows.withColumn(_SALT_COLUMN, row_salt), lookup.withColumn(
        _SALT_COLUMN, F.explode(lookup_salts)
    )


def _equi_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, null_matches: bool
) -> DataFrame:
    """Join on equal keys, returning the columns of ``rows`` in order, followed by the lookup's non-key columns."""
    right_keys = {key: f"_their_{key}" for key in on}
    operator = "<=>" if null_matches else "="
    condition = " AND ".join(
        f"{key} {operator} {right_key}" for key, right_key in right_keys.items()
    )
    return rows.join(
        lookup.withColumnsRenamed(right_keys), F.expr(condition), how
    ).drop(*right_keys.values())
