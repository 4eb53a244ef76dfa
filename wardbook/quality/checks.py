"""Column-level data tests and a runner that batches them to minimize table scans."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.operators.reshape import create_local_table, union_all
from wardbook.storage.warehouse import Relation

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"

_CHECK_KEY_COLUMNS = ("model_name", "column_name", "check_name")


class Check(NamedTuple):
    """A data quality check on one column. Nulls fail only ``not_null``, and strings are compared exactly."""

    model: Relation
    column: str
    kind: str
    accepted: tuple[sql.Constant, ...] = ()


class DataTestError(AssertionError):
    """Raised when at least one data test fails."""


def define_checks(
    model: Relation,
    unique: Iterable[str] = (),
    not_null: Iterable[str] = (),
    accepted: Mapping[str, Iterable[sql.Constant]] | None = None,
) -> list[Check]:
    """Define the checks for a model."""
    return [
        *(Check(model, column, UNIQUE) for column in unique),
        *(Check(model, column, NOT_NULL) for column in not_null),
        *(
            Check(model, column, ACCEPTED_VALUES, tuple(values))
            for column, values in (accepted or {}).items()
        ),
    ]


def run_checks(
    tables: Mapping[Relation, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row per check with its ``failures`` count and ``passed`` flag.

    ``failures`` counts rows for ``not_null`` and distinct invalid values for the other two check types. Each table is
    scanned once for all its null and accepted-value checks, plus one single-column scan per uniqueness check.
    """
    failure_count = F.when(F.col("bad_value").isNull(), F.col("occurrences")).otherwise(
        1
    )
    failures_df = (
        _count_violations(tables, checks)
        .groupBy("check_no")
        .agg(F.sum(failure_count).alias("failures"))
    )
    return (
        _create_checks_table(failures_df.sparkSession, checks)
        .join(F.broadcast(failures_df), "check_no", "left")
        .fillna({"failures": 0})
        .select(
            *_CHECK_KEY_COLUMNS, "failures", (F.col("failures") == 0).alias("passed")
        )
    )


def list_violations(
    tables: Mapping[Relation, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """List each ``bad_value`` per check as a string (null for ``not_null``), with its occurrence count."""
    violations_df = _count_violations(tables, checks)
    checks_df = F.broadcast(_create_checks_table(violations_df.sparkSession, checks))
    return violations_df.join(checks_df, "check_no", "left").select(
        *_CHECK_KEY_COLUMNS, "bad_value", "occurrences"
    )


def summarize_by_model(results_df: DataFrame) -> DataFrame:
    """Aggregate the results of :func:`run_checks` by model."""
    return results_df.groupBy("model_name").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~F.col("passed")).cast("int").alias("failed_checks"),
        F.sum("failures").alias("failures"),
        F.bool_and("passed").alias("passed"),
    )


def describe_failures(results_df: DataFrame) -> list[str]:
    """Return a one-line message for each failed check."""
    return sorted(
        f"{row.model_name}.{row.column_name} {row.check_name}: {row.failures}"
        for row in results_df.filter("NOT passed").collect()
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of a column with their ``occurrences``."""
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def _create_checks_table(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    rows = [
        (check_no, check.model.name, check.column, check.kind)
        for check_no, check in enumerate(checks)
    ]
    return create_local_table(
        spark,
        rows,
        "check_no int, model_name string, column_name string, check_name string",
    )


def _count_violations(
    tables: Mapping[Relation, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Count ``occurrences`` per ``check_no`` and ``bad_value``."""
    violation_dfs, row_checks = [], defaultdict(dict)
    for check_no, check in enumerate(checks):
        if check.kind == UNIQUE:
            duplicates_df = find_duplicate_values(tables[check.model], check.column)
            bad_value = F.col(check.column).cast("string").alias("bad_value")
            violation_dfs.append(
                duplicates_df.select(
                    F.lit(check_no).alias("check_no"), bad_value, "occurrences"
                )
            )
        else:
            row_checks[check.model][check_no] = check
    if row_checks:
        invalid_cells_df = union_all(
            _find_invalid_cells(tables[model], model_checks)
            for model, model_checks in row_checks.items()
        )
        violation_dfs.append(
            invalid_cells_df.groupBy("check_no", "bad_value").agg(
                F.count("*").alias("occurrences")
            )
        )
    return union_all(violation_dfs)


def _find_invalid_cells(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Return one row per null or accepted-value violation. Rows that pass every check produce no output."""
    conditions, violation_exprs = [], []
    for check_no, check in checks.items():
        column = sql.identifier(check.column)
        is_invalid = (
            f"{column} IS NULL"
            if check.kind == NOT_NULL
            else f"NOT {sql.is_in(column, check.accepted)}"
        )
        conditions.append(is_invalid)
        violation_exprs.append(
            f"IF({is_invalid}, struct({check_no} AS check_no, CAST({column} AS STRING) AS bad_value), NULL)"
        )
    violations_array = (
        f"IF({' OR '.join(conditions)}, array({', '.join(violation_exprs)}), NULL)"
    )
    return df.selectExpr(f"inline({violations_array})").filter("check_no IS NOT NULL")
