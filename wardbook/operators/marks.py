"""Flag stored rows that match a set of keys, without shuffling their non-key columns.

When the key set is too large to broadcast, a plain join would shuffle and sort entire rows. Instead, only each row's
key and file position are joined. The matching positions are encoded as a bitmap, which is broadcast to a second scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import get_broadcast_threshold, lookup_join
from wardbook.operators.reshape import union_all
from wardbook.storage.scratch import SizedDataFrame, stash

MATCH_FLAG_COLUMN = "_marked"

_ROW_POSITION_EXPRS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_word": "_metadata.row_index DIV 64",
    "_bit": "CAST(_metadata.row_index % 64 AS INT)",
}
_BITMAP_WORD_KEYS = ["_file", "_word"]
_BYTES_PER_WORD = 24


def flag_matches_in_batches(df: DataFrame, keys: SizedDataFrame) -> list[DataFrame]:
    """Add ``MATCH_FLAG_COLUMN``, indicating whether each row has a null-safe match in the distinct ``keys``.

    ``df`` must be read directly from Parquet. The result is split into batches of whole files so that each batch's
    bitmap fits within the broadcast threshold. Run one batch at a time or use :func:`union_batches`.
    """
    key_cols = keys.rows.columns
    threshold = get_broadcast_threshold(df.sparkSession)
    if keys.size_in_bytes <= threshold:
        flags = SizedDataFrame(
            keys.rows.withColumn(MATCH_FLAG_COLUMN, F.lit(True)), keys.size_in_bytes
        )
        return [
            lookup_join(df, flags, key_cols, null_matches=True).fillna(
                {MATCH_FLAG_COLUMN: False}
            )
        ]

    indexed = df.withColumns(
        {name: F.expr(expr) for name, expr in _ROW_POSITION_EXPRS.items()}
    )
    matches = lookup_join(
        indexed.select(*key_cols, *_ROW_POSITION_EXPRS),
        keys,
        key_cols,
        "left_semi",
        null_matches=True,
    )
    bitmap = stash(
        matches.groupBy(*_BITMAP_WORD_KEYS).agg(
            F.expr("bit_or(shiftleft(1L, _bit)) AS _bits")
        )
    )
    is_match = F.expr("coalesce(getbit(_bits, _bit) = 1, false)").alias(
        MATCH_FLAG_COLUMN
    )

    batches = []
    for (start, end), num_bytes in _plan_file_ranges(
        sorted(bitmap.groupBy("_file").count().collect()), threshold
    ):
        in_batch = F.col("_file").between(start, end)
        joined = lookup_join(
            indexed.filter(in_batch),
            SizedDataFrame(bitmap.filter(in_batch), num_bytes),
            _BITMAP_WORD_KEYS,
        )
        batches.append(joined.select(*df.columns, is_match))
    return batches


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union the batches. Multiple batches are materialized one at a time, so no query needs all their broadcasts."""
    return batches[0] if len(batches) == 1 else union_all(map(stash, batches))


def get_matched_rows(batches: Sequence[DataFrame]) -> DataFrame:
    """Return the matched rows from all batches, without the flag column."""
    return union_batches(
        [batch.filter(MATCH_FLAG_COLUMN).drop(MATCH_FLAG_COLUMN) for batch in batches]
    )


def _plan_file_ranges(
    words_per_file: Iterable[tuple[int, int]], max_bytes: int
) -> Iterator[tuple[tuple[int, int], int]]:
    """Yield ranges covering all file hashes, with bitmap sizes in bytes. Only a single file can exceed the limit."""
    start, num_bytes = -(2**63), 0
    for file_hash, num_words in words_per_file:
        if num_bytes and num_bytes + num_words * _BYTES_PER_WORD > max_bytes:
            yield (start, file_hash - 1), num_bytes
            start, num_bytes = file_hash, 0
        num_bytes += num_words * _BYTES_PER_WORD
    yield (start, 2**63 - 1), num_bytes
