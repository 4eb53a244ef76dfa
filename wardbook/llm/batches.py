"""Helpers for running NumPy code over Arrow batches inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardbook.session import temporary_defaults
from wardbook.storage import files, scratch

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so that executors can import it without installing it."""
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, f"{scratch.new_scratch_path(spark, _PACKAGE.name)}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to a few megabytes, keeping off-heap memory use low."""
    return temporary_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}
    )


def map_to_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition. It must yield batches as one sequence per column in ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    pa.array(column, field.type)
                    for column, field in zip(columns, schema)
                ],
                schema=schema,
            )

    return df.mapInArrow(map_partition, schema_ddl)


def map_to_rows(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema_ddl: str,
    batch_size: int = 256,
) -> DataFrame:
    """Like :func:`map_to_columns`, but ``func`` yields individual rows."""

    def map_partition(batches: Batches) -> Iterator[Sequence]:
        results = iter(func(batches))
        while rows := list(islice(results, batch_size)):
            yield list(zip(*rows))

    return map_to_columns(df, map_partition, schema_ddl)


def slice_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices with about ``target_bytes`` of ``text`` each. A single text is never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1),
            len(batch),
        ]
        yield from (
            batch[start:end]
            for start, end in zip(boundaries, boundaries[1:])
            if start < end
        )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting each batch one slice at a time."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // (batch.nbytes + 1))
        for start in range(0, len(batch), rows_per_slice):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_per_slice).columns
                )
            )


def group_sorted_rows(batches: Batches, key_columns: int) -> Iterator[Iterator[tuple]]:
    """Group sorted rows by their first ``key_columns`` columns, yielding a row iterator per group."""
    return (
        group
        for _, group in groupby(iter_rows(batches), itemgetter(slice(key_columns)))
    )


def group_sorted_batches(
    batches: Batches, key_col: str
) -> Iterator[tuple[int, Batches]]:
    """Like :func:`group_sorted_rows` for one integer column, yielding each key with an iterator over its batches."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(batch[key_col].to_numpy())) + 1), len(batch)]
        )
        if start < end
    )
    return groupby(slices, lambda batch_slice: batch_slice[key_col][0].as_py())


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``len(texts) + 1`` offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``: the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
