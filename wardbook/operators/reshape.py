"""Helpers for unioning DataFrames and building the small static tables used in reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.operators.ranking import get_latest_per_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows and a DDL schema such as ``"name string, position int"``.

    Passing the data as Arrow produces a local relation, so Spark knows its size and starts no Python worker.
    """
    schema, rows = StructType.fromDDL(schema_ddl), list(rows)
    values = {
        name: [row[position] for row in rows]
        for position, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)


def with_default_rows(
    report_df: DataFrame, keys: Sequence[str], defaults: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Add the rows of ``defaults`` whose keys are missing from a report that is unique on ``keys``.

    Columns omitted from a default row are set to null.
    """
    column_names = report_df.columns
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in report_df.dtypes)
    defaults_df = create_local_table(
        report_df.sparkSession,
        ([row.get(name) for name in column_names] for row in defaults),
        schema_ddl,
    )
    combined_df = report_df.withColumn("_found", F.lit(True)).union(
        defaults_df.withColumn("_found", F.lit(False))
    )
    return get_latest_per_key(combined_df, keys, ["_found"]).drop("_found")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    When Spark pushes a filter below a projection, it inlines the projected expression at every reference.
    Wrapping the expression in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))
