"""Skew-tolerant running totals and lag/lead values over each key's ordered rows.

A standard window sorts all rows of a key in one task, which stalls on hot keys such as a placeholder patient ID
assigned to every unidentified patient. This module range-partitions the rows of hot keys into consecutive
chunks. Windows run per chunk, and a one-row summary of each chunk propagates the running values across chunk
boundaries. All other keys are processed separately with a single window. The partition count scales with the row count.

    Timelines.of(encounters_df, "patient_id", ["encounter_id"]).scan(earlier_days=sum_before(F.col("days"))).rows
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.skew import (
    HotKeys,
    find_hot_keys,
    hot_key_rows,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from wardbook.storage.scratch import stash

_CHUNK_COLUMN = "_stretch"

# Chunks are hash-partitioned across tasks, so use several per task to balance the load.
_CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows, excluding the current row."""

    value: Column
    is_sum: bool
    from_earlier: bool

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate ``value`` over the window defined by ``partition_by`` and ``order_by``."""
        direction = F.asc if self.from_earlier else F.desc
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            F.sum(value).over(window)
            if self.is_sum
            else F.last(value, ignorenulls=True).over(window)
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return a chunk's partial aggregate, to be propagated across chunk boundaries."""
        if self.is_sum:
            return F.sum(self.value)
        agg_func = F.max_by if self.from_earlier else F.min_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def combine(self, *partials: Column) -> Column:
        """Merge partial aggregates. Pass the within-chunk value first, then the value from other chunks."""
        return (
            sum(F.coalesce(partial, F.lit(0)) for partial in partials)
            if self.is_sum
            else F.coalesce(*partials)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0."""
    return RunningAggregate(value, is_sum=True, from_earlier=True)


def sum_after(value: Column) -> RunningAggregate:
    """Sum ``value`` over the following rows, defaulting to 0."""
    return RunningAggregate(value, is_sum=True, from_earlier=False)


def last_before(value: Column) -> RunningAggregate:
    """Get the last preceding non-null value. Wrap columns in a struct to get the previous row's values, even if null."""
    return RunningAggregate(value, is_sum=False, from_earlier=True)


def first_after(value: Column) -> RunningAggregate:
    """Get the first following non-null value."""
    return RunningAggregate(value, is_sum=False, from_earlier=False)


@dataclass(frozen=True)
class Timelines:
    """Rows partitioned by a non-null ``key`` and sorted by ``order``, which must be non-null and unique per key."""

    _ordinary: DataFrame
    _stretches: DataFrame | None
    key: str
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        proxy_df: DataFrame | None = None,
    ) -> Timelines:
        """Partition ``df`` for scanning. It is read several times, so it should be backed by files.

        If ``df`` is expensive to compute, pass a cheap ``proxy_df`` with a similar key distribution, such as
        its source table. Hot keys are then detected on the proxy, and ``df`` is computed only once.
        """
        estimation_df = df if proxy_df is None else proxy_df
        hot_keys = find_hot_keys(estimation_df, [key])
        num_partitions = estimate_num_partitions(df.sparkSession, estimation_df.count())
        if not hot_keys.hashes:
            return cls(df.repartition(num_partitions, key), None, key, order_by)
        df = df if proxy_df is None else stash(df)
        return cls(
            df.filter(~hot_keys.is_hot()).repartition(num_partitions, key),
            _split_hot_keys_into_chunks(df, hot_keys, order_by),
            key,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self._ordinary
            if self._stretches is None
            else self._ordinary.unionByName(self._stretches.drop(_CHUNK_COLUMN))
        )

    def scan(self, **columns: RunningAggregate) -> Timelines:
        """Add running aggregate columns. They can reference columns from earlier scans and reuse their shuffle."""
        window_exprs = {
            name: aggregate.combine(
                aggregate.over(aggregate.value, [self.key], self.order)
            )
            for name, aggregate in columns.items()
        }
        chunks_df = None if self._stretches is None else self._scan_stretches(columns)
        return replace(
            self,
            _ordinary=self._ordinary.withColumns(window_exprs),
            _stretches=chunks_df,
        )

    def _scan_stretches(self, columns: Mapping[str, RunningAggregate]) -> DataFrame:
        """Scan the hot-key chunks, materializing them first since they are read twice and their bounds are sampled."""
        chunks_df = stash(self._stretches)
        chunk_keys = [self.key, _CHUNK_COLUMN]
        summaries_df = chunks_df.groupBy(*chunk_keys).agg(
            *(
                aggregate.summary(self.order).alias(name)
                for name, aggregate in columns.items()
            )
        )
        carryover_exprs = (
            aggregate.over(F.col(name), [self.key], [_CHUNK_COLUMN]).alias(name)
            for name, aggregate in columns.items()
        )
        carryover_df = summaries_df.select(
            *chunk_keys, F.struct(*carryover_exprs).alias("_carried")
        )
        window_exprs = {
            name: aggregate.combine(
                aggregate.over(aggregate.value, chunk_keys, self.order),
                F.col("_carried")[name],
            )
            for name, aggregate in columns.items()
        }
        num_partitions = max(
            get_shuffle_partitions(chunks_df.sparkSession),
            estimate_num_partitions(chunks_df.sparkSession, chunks_df.count()),
        )
        return (
            chunks_df.repartition(num_partitions, *chunk_keys)
            .join(carryover_df, chunk_keys, "left")
            .withColumns(window_exprs)
            .drop("_carried")
        )


def _split_hot_keys_into_chunks(
    df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the hot-key rows and tag each with its chunk ID."""
    spark = df.sparkSession
    num_tasks = min(
        get_shuffle_partitions(spark),
        math.ceil(hot_keys.estimated_rows / hot_key_rows(spark)),
    )
    partitioned_df = df.filter(hot_keys.is_hot()).repartitionByRange(
        num_tasks * _CHUNKS_PER_TASK, *hot_keys.columns, *order_by
    )
    return partitioned_df.withColumn(_CHUNK_COLUMN, F.spark_partition_id())
