"""Readers for the Parquet tables in a data directory. Each table is a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources import schemas
from wardbook.storage import files


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed messages from the Parquet files at ``path``."""
    return spark.read.schema(
        schemas.to_ddl(schemas.TABLE_SCHEMAS["encounter_feed"])
    ).parquet(path)


def stream_feed(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet files as they arrive in ``path``."""
    reader = spark.readStream.schema(
        schemas.to_ddl(schemas.TABLE_SCHEMAS["encounter_feed"])
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so turn a single file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
