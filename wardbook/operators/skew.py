"""Detect hot keys that cause data skew, and estimate partition counts."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.wardbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
TASK_ROWS_CONF = "spark.wardbook.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000
_MIN_ROWS_PER_CORE = 10_000

log = logging.getLogger(__name__)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to sort ``row_count`` rows with bounded memory per task.

    By default, Spark sizes partitions by compressed bytes and never exceeds the shuffle partition count.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_CONF, str(DEFAULT_TASK_ROWS)))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_CORE
    )
    return max(1, usable_cores, math.ceil(row_count / rows_per_task))


class HotKeys(NamedTuple):
    """Hashes of the most frequent values of the key columns, with their estimated total row count."""

    columns: Sequence[str | Column]
    hashes: list[int]
    estimated_rows: int

    def is_hot(self) -> Column:
        """Return a non-null boolean column flagging rows with a hot key. A null key can also be hot."""
        if not self.hashes:
            return F.lit(False)
        return F.xxhash64(*self.columns).isin(self.hashes)


def find_hot_keys(df: DataFrame, key_columns: Sequence[str | Column]) -> HotKeys:
    """Estimate the hot keys from a sample of the key columns.

    The estimate only affects partitioning, so false positives and false negatives do not change query results.
    """
    threshold = hot_key_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(F.xxhash64(*key_columns).alias("key"))
        .sample(fraction=fraction, seed=1)
        .groupBy("key")
        .agg(F.count("*").alias("sampled"))
        .filter(F.col("sampled") >= threshold * fraction)
        .orderBy(F.desc("sampled"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if len(top_keys) == _MAX_HOT_KEYS:
        log.warning(
            "only the %d heaviest keys are spread; consider raising %s",
            _MAX_HOT_KEYS,
            HOT_KEY_ROWS_CONF,
        )
    return HotKeys(
        key_columns,
        [row.key for row in top_keys],
        int(sum(row.sampled for row in top_keys) / fraction),
    )
