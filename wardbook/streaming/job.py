"""Base classes for streaming jobs, covering checkpoint and table locations and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardbook.operators.reshape import create_local_table
from wardbook.session import temporary_defaults
from wardbook.storage.scratch import short_lived_stashes
from wardbook.storage.versions import MissingTableError

# Without a watermark, state outgrows the heap. Use RocksDB, and checkpoint only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables in ``folder``. Reusing a folder resumes from its checkpoint."""

    # Spark config defaults for the query. Settings already on the session take precedence.
    default_settings: Mapping[str, str] = _STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Transform the source stream into the rows to write to the sink."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the writer for the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. ``"1 minute"``. By default, process the backlog and stop."""
        writer = self.sink(self.transform(source_df)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with temporary_defaults(self.spark, self.default_settings):
            return writer.start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(source_df).awaitTermination()
        return self.read()


class AppendStreamJob(StreamJob):
    """An append-only job whose output schema is ``columns``. Spark's file sink commits each batch exactly once."""

    columns: str

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", f"{self.folder}/rows")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(f"{self.folder}/rows")


class ForeachBatchJob(StreamJob):
    """A job that writes each micro-batch to its tables using ``foreachBatch``."""

    output_mode = "append"
    result_columns: str

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Spark may replay it after a restart, so writes must be idempotent on ``batch_id``."""

    @abstractmethod
    def stored_result(self) -> DataFrame:
        """Read the result from the job's tables, which are created by the first batch."""

    def starting_result(self) -> DataFrame:
        """Return the result before any batch has run: by default, an empty DataFrame with ``result_columns``."""
        return create_local_table(self.spark, [], self.result_columns)

    def read(self) -> DataFrame:
        try:
            return self.stored_result()
        except MissingTableError:
            return self.starting_result()

    def sink(self, df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_stashes(self.spark):
                self.apply_batch(batch_df, batch_id)

        return df.writeStream.outputMode(self.output_mode).foreachBatch(process_batch)
