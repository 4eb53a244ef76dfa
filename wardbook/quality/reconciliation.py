"""Cross-table reconciliation, which detects inconsistencies that column-level tests cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from wardbook.models import marts
from wardbook.operators.reshape import union_all

_COUNT_COLUMNS = ("encounters", "readmissions")


def reconcile(
    raw: DataFrame, fact: DataFrame, patients: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare each mart by key with a rebuild from its upstream table, returning one row per mart.

    A key is mismatched if its rows differ in count or in any column, or if it is missing from either side.
    This detects stale or partially refreshed marts. Only keys, counts and fingerprints are shuffled.
    """
    fact_counts = (F.lit(1), F.col(marts.OUTCOME_COLUMN))
    dim_counts = [F.col(name) for name in rates.OUTCOME_TOTALS]
    comparisons = {
        "fct_encounter": _compare_by_key(
            marts.build_fact_from_raw(raw), fact, "encounter_id", *fact_counts
        ),
        "dim_patient": _compare_by_key(
            marts.dim_patient(fact), patients, "patient_id", *dim_counts
        ),
        "dim_diagnosis_category": _compare_by_key(
            marts.dim_diagnosis_category(fact), categories, "category_name", *dim_counts
        ),
    }
    return union_all(
        result.select(F.lit(name).alias("model_name"), "*")
        for name, result in comparisons.items()
    )


def _compare_by_key(
    source: DataFrame, mart: DataFrame, key: str, *counts: Column
) -> DataFrame:
    sides = {"source": source, "mart": mart}
    # Add source hashes and subtract mart hashes, so identical multisets of rows sum to zero.
    row_hash = fingerprint(source.columns)[FINGERPRINT_COLUMNS[0]].cast(
        "decimal(20, 0)"
    )
    combined = union_all(
        table.select(
            key,
            (row_hash if side == "source" else -row_hash).alias("content"),
            *(
                (F.coalesce(count, F.lit(0)) * int(side == output_side)).alias(
                    f"{output_side}_{name}"
                )
                for name, count in zip(_COUNT_COLUMNS, counts)
                for output_side in sides
            ),
        )
        for side, table in sides.items()
    )
    mismatch_count = F.count_if(F.col("content") != 0)
    return (
        combined.groupBy(key)
        .agg(*rates.sum_columns(*combined.columns[1:]))
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in combined.columns[2:]
            ),
            mismatch_count.alias("mismatched_keys"),
            (mismatch_count == 0).alias("passed"),
        )
    )
