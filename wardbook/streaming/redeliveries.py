"""Deduplicate redelivered rows in a stream."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key over the stream's lifetime, tracking seen keys in Spark's state store.

    Streaming ``dropDuplicates`` shuffles every row, so a producer that keeps resending one message would create a
    hot key and overload a single task. To limit this skew, first drop exact duplicates within each Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key_cols))
