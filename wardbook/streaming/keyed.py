"""A table for streaming upserts and key lookups whose cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.operators.joins import lookup_join
from wardbook.operators.ranking import get_latest_per_key
from wardbook.storage.scratch import materialize_with_size
from wardbook.storage.versions import MissingTableError, VersionedFolder

_BATCH_COLUMN = "_batch"
_MAX_BLOCKS = 10_000
_MAX_RANGES = 200


class KeyedTable:
    """A merge-on-read table with a non-null ``key``. Each batch's changes are stored as a layer sorted by that key.

    The current row for a key is the one with the greatest ``order``, which defaults to the batch ID. Every
    ``merge_every`` layers of the same tier are compacted into a larger one, which keeps write amplification low.

    Reads accept a batch ID, ``before``, and see a snapshot of the table as of the start of that batch. A batch
    replayed after a restart therefore reads the same rows and writes the same changes as its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str] = (_BATCH_COLUMN,),
        merge_every: int = 16,
    ):
        self.spark = spark
        self.key = list(key)
        self.order = order
        self.merge_every = merge_every
        self._changes = VersionedFolder(spark, f"{path}/changes")
        self._merged = VersionedFolder(spark, f"{path}/merged")

    def is_empty(self, before: int | None = None) -> bool:
        """Return True if no batch has been committed to the table yet."""
        return not self._changes.committed(before)

    def upsert(
        self, df: DataFrame, batch_id: int, for_lookups: bool = True
    ) -> DataFrame:
        """Upsert rows with unique keys and return them. ``for_lookups=False`` skips sorting for full-scan-only tables."""

        def sort_if_needed(layer_df: DataFrame) -> DataFrame:
            return layer_df.orderBy(*self.key) if for_lookups else layer_df

        upserted_df = self._changes.put(
            sort_if_needed(
                df.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            ),
            batch_id,
        )
        if self._merged_from(batch_id) < batch_id:
            paths = self._layers(before=batch_id + 1, since=self._merged_from(batch_id))
            self._merged.put(
                sort_if_needed(
                    get_latest_per_key(
                        self.spark.read.parquet(*paths), self.key, self.order
                    )
                ),
                batch_id,
            )
        return upserted_df.drop(_BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows. In the base (oldest and largest) layer, only keys with later changes are shuffled."""
        base_path, *change_paths = self._layers(before)
        df = self.spark.read.parquet(base_path)
        if change_paths:
            changes_df = self.spark.read.parquet(*change_paths)
            changed_keys = materialize_with_size(
                changes_df.select(*self.key).distinct()
            )
            candidates_df = lookup_join(
                df, changed_keys, self.key, "left_semi"
            ).unionByName(changes_df)
            latest_df = get_latest_per_key(candidates_df, self.key, self.order)
            df = lookup_join(df, changed_keys, self.key, "left_anti").unionByName(
                latest_df
            )
        return df.drop(_BATCH_COLUMN)

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a prefix of the table's key.

        The first key column must be an integer. Range predicates on it are pushed down to skip files and pages.
        """
        paths = self._layers(before)
        keys = materialize_with_size(keys_df)
        df = lookup_join(
            self._scan(paths, compute_covering_ranges(keys.rows, self.key[0])),
            keys,
            keys_df.columns,
            "left_semi",
        )
        if len(paths) > 1:
            df = get_latest_per_key(df, self.key, self.order)
        return df.drop(_BATCH_COLUMN)

    def _scan(
        self, paths: Sequence[str], key_ranges: Sequence[tuple[int, int]]
    ) -> DataFrame:
        return self.spark.read.parquet(*paths).filter(
            sql.in_ranges(self.key[0], key_ranges) or "false"
        )

    def _merged_from(self, batch_id: int) -> int:
        """Return the first batch ID of the largest compaction range that ends at ``batch_id``."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * self.merge_every) == 0:
            num_batches *= self.merge_every
        return batch_id + 1 - num_batches

    def _layers(self, before: int | None, since: int = 0) -> list[str]:
        """Return the paths of the layers covering batches from ``since`` onward, oldest first."""
        compacted_paths, layers = self._merged.committed(before), {}
        for batch_id, change_path in self._changes.committed(before).items():
            if batch_id in compacted_paths:
                layers = {
                    last_id: path
                    for last_id, path in layers.items()
                    if last_id < self._merged_from(batch_id)
                }
            layers[batch_id] = compacted_paths.get(batch_id, change_path)
        if not layers:
            raise MissingTableError(f"nothing has been stored in {self._changes.path}")
        return [path for last_id, path in layers.items() if last_id >= since]


def compute_covering_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Return a bounded number of inclusive ranges covering an integer column's values, split at the widest gaps."""
    for shift in range(0, 64, 8):
        blocks = df.select(F.shiftright(column, shift)).distinct().take(_MAX_BLOCKS + 1)
        if len(blocks) <= _MAX_BLOCKS:
            break
    blocks = sorted(block for (block,) in blocks)
    gaps = {
        i: blocks[i] - blocks[i - 1]
        for i in range(1, len(blocks))
        if blocks[i] > blocks[i - 1] + 1
    }
    splits = sorted({0, *nlargest(_MAX_RANGES - 1, gaps, key=gaps.get), len(blocks)})
    return [
        (blocks[start] << shift, ((blocks[end - 1] + 1) << shift) - 1)
        for start, end in zip(splits, splits[1:])
    ]
