"""Partition a corpus into shards of consecutive documents, deterministically across runs and clusters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import Batches
from wardbook.llm.corpus import select_clean_text
from wardbook.operators.ranking import with_global_row_number
from wardbook.storage.scratch import short_lived_stashes

DOCS_PER_SHARD = 4_096

# At this limit, shards exceed their target size instead of growing in number, which keeps the boundary list small.
_MAX_SHARDS = 200_000


class ShardRanges(NamedTuple):
    """Ranges of ``doc_id``, defined by their first ids in ascending order."""

    first_ids: np.ndarray

    @property
    def size(self) -> int:
        return max(1, len(self.first_ids))

    def shard_of(self, doc_id: Column) -> Column:
        """Return the shard index of each id. Null ids map to the first shard."""
        boundaries = self.first_ids[1:]

        @F.arrow_udf("int")
        def lookup_shard(ids: pa.Array) -> pa.Array:
            filled_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
            return pa.array(
                np.searchsorted(boundaries, filled_ids, "right"), pa.int32()
            )

        return lookup_shard(doc_id.cast("bigint"))


def plan_shards(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> ShardRanges:
    """Compute shard ranges of ``docs_per_shard`` distinct ids each, reading only the id column."""
    with short_lived_stashes(docs.sparkSession):
        ranked = with_global_row_number(
            select_clean_text(docs).select("doc_id").dropna().distinct(),
            [F.col("doc_id")],
            "rank",
        )
        shard_size = max(docs_per_shard, math.ceil(ranked.count() / _MAX_SHARDS))
        first_ids = ranked.filter((F.col("rank") - 1) % shard_size == 0).select(
            "doc_id"
        )
        return ShardRanges(np.sort(first_ids.toArrow()["doc_id"].to_numpy()))


def shard_and_sort(docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``shard``, one shard per partition, sorted by id (nulls first) and then text."""
    shards = plan_shards(docs, docs_per_shard)
    sharded = select_clean_text(docs).withColumn(
        "shard", shards.shard_of(F.col("doc_id"))
    )
    return sharded.repartitionById(shards.size, "shard").sortWithinPartitions(
        "doc_id", "text"
    )


def group_by_shard(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group the batches of a :func:`shard_and_sort` partition by shard index."""
    return groupby(batches, lambda batch: batch["shard"][0].as_py())
