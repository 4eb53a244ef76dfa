"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardbook.session import temporary_defaults
from wardbook.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Disable dictionary encoding and compression so that the Parquet file size reflects the raw data size.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

# Upstream shuffle files are no longer needed once a DataFrame is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardbook-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame and an upper bound on its data size in bytes."""

    rows: DataFrame
    size_in_bytes: int


def stash(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new scratch directory and read them back.

    This truncates the lineage like ``checkpoint()``, but still allows column pruning and predicate pushdown.
    The files are deleted when the application exits.
    """
    return _read_parquet(rows, _write_to_scratch(rows, {}))


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Like :func:`stash`, but also return the size, for deciding whether a narrow DataFrame can be broadcast."""
    path = _write_to_scratch(rows, _UNCOMPRESSED_WRITE_OPTIONS)
    return SizedDataFrame(
        _read_parquet(rows, path), files.total_bytes(rows.sparkSession, path)
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate results it materialized."""
    path = new_scratch_path(spark, "stash")
    with short_lived_stashes(spark):
        result_df = compute()
        _write_parquet(result_df, path, {})
    _schedule_cleanup(spark, path)
    return _read_parquet(result_df, path)


@contextmanager
def short_lived_stashes(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data materialized within the context, so jobs and streams do not accumulate scratch files."""
    scratch_paths: list[str] = []
    token = _scoped_temp_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for path in scratch_paths:
            fs, jvm_path = files.hadoop_path(spark, path)
            fs.delete(jvm_path, True)


def _write_to_scratch(rows: DataFrame, options: Mapping[str, str]) -> str:
    path = new_scratch_path(rows.sparkSession, "stash")
    _write_parquet(rows, path, options)
    _schedule_cleanup(rows.sparkSession, path)
    return path


def _write_parquet(rows: DataFrame, path: str, options: Mapping[str, str]) -> None:
    with temporary_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(path)


def _schedule_cleanup(spark: SparkSession, path: str) -> None:
    scratch_paths = _scoped_temp_folders.get()
    if scratch_paths is None:
        fs, jvm_path = files.hadoop_path(spark, path)
        fs.deleteOnExit(jvm_path)
    else:
        scratch_paths.append(path)


def _read_parquet(rows: DataFrame, path: str) -> DataFrame:
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
