"""Diagnostic reports for troubleshooting data quality issues in the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import icd9, rates, sql
from wardbook.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from wardbook.functions.medications import DOSE_STATUSES, DRUG_COLUMNS
from wardbook.models.staging import STG_DIAGNOSES, stg_encounters
from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import with_default_rows
from wardbook.quality.checks import find_duplicate_values
from wardbook.sources.schemas import ENCOUNTER_SCHEMA, GENDERS, OUTCOMES

_DRUG_STATUSES = f"array({', '.join(DRUG_COLUMNS)})"

# Row-level validation rules and their failure conditions, in reporting order.
ROW_RULES = {
    "missing_encounter_id": "encounter_id IS NULL",
    "repeated_encounter_id": "occurrences > 1",
    "missing_patient": "patient_nbr IS NULL",
    "missing_length_of_stay": "time_in_hospital IS NULL",
    "bad_outcome": f"NOT {sql.is_in_null_safe('readmitted', OUTCOMES)}",
    "bad_gender": f"NOT {sql.is_in('gender', GENDERS)}",
    "bad_dose_status": f"size(array_except({_DRUG_STATUSES}, {sql.array(DOSE_STATUSES)})) > 0",
}


def with_rule_violations(raw: DataFrame) -> DataFrame:
    """Add ``reasons``, a comma-separated list of the rules each raw row violates (empty for valid rows)."""
    violations = (
        F.when(F.expr(condition), name) for name, condition in ROW_RULES.items()
    )
    with_occurrences = lookup_join(
        raw, find_duplicate_values(raw, "encounter_id"), ["encounter_id"]
    )
    return with_occurrences.withColumn("reasons", F.concat_ws(",", *violations)).drop(
        "occurrences"
    )


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return each duplicate encounter id with its row, version and patient counts and its join fan-out.

    ``joined_rows`` is the row count from joining encounters to their primary diagnoses and ages on the id alone.
    It is null if that count overflows 64 bits.
    """
    fingerprinted = raw.withColumns(fingerprint(list(ENCOUNTER_SCHEMA))).select(
        "encounter_id", "patient_nbr", "diag_1", *FINGERPRINT_COLUMNS
    )
    row_count = F.sum("copies")
    diagnosis_count = F.sum("diagnosed")
    return (
        lookup_join(
            fingerprinted,
            find_duplicate_values(raw, "encounter_id"),
            ["encounter_id"],
            "left_semi",
        )
        .groupBy("encounter_id", "patient_nbr", *FINGERPRINT_COLUMNS)
        .agg(F.count("*").alias("copies"), F.count("diag_1").alias("diagnosed"))
        .groupBy("encounter_id")
        .agg(
            row_count.alias("copies"),
            F.count("*").alias("distinct_versions"),
            F.count_distinct("patient_nbr").alias("distinct_patients"),
            F.try_multiply(
                F.try_multiply(row_count, row_count),
                F.greatest(F.lit(1), diagnosis_count),
            ).alias("joined_rows"),
        )
    )


def unaccepted_values(raw: DataFrame) -> DataFrame:
    """Return each value outside its column's accepted values, with its count and first encounter id."""
    column = F.col("column_name")
    value = F.col("bad_value")
    is_accepted = (
        F.when(column == "readmitted", value.isin(*OUTCOMES))
        .when(column == "gender", value.isin(*GENDERS))
        .otherwise(value.isin(*DOSE_STATUSES))
    )
    return (
        raw.unpivot(
            "encounter_id",
            ["readmitted", "gender", *DRUG_COLUMNS],
            "column_name",
            "bad_value",
        )
        .filter(~is_accepted)
        .groupBy(column, value)
        .agg(
            F.count("*").alias("occurrences"),
            F.min("encounter_id").alias("first_encounter_id"),
        )
    )


def find_malformed_codes(raw: DataFrame) -> DataFrame:
    """Return diagnosis codes that are neither numeric nor V or E codes, and so are silently mapped to ``Other``."""
    return (
        STG_DIAGNOSES.over(stg_encounters(raw))
        .filter(icd9.is_malformed("icd9_code"))
        .groupBy("icd9_code")
        .agg(
            F.count("*").alias("occurrences"),
            F.sum("is_primary_diagnosis_flag").alias("primary_occurrences"),
            F.min("encounter_id").alias("first_encounter_id"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, ``"None"`` string count, exact distinct count and most frequent value.

    A single scan counts every (column, value) pair. Ties for the most frequent value go to the smallest string.
    """
    string_df = df.selectExpr(
        *(
            f"CAST({name} AS STRING) AS {name}"
            for name in map(sql.identifier, df.columns)
        )
    )
    profiles = (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(value IS NULL, occurrences, 0))").alias("null_count"),
            F.expr("sum(IF(value = 'None', occurrences, 0))").alias("none_count"),
            F.count("value").alias("distinct_count"),
            F.expr(
                "min(IF(value IS NULL, NULL, struct(-occurrences AS rarity, value)))"
            ).alias("top"),
        )
        .withColumns(
            {
                "top_value": F.col("top.value"),
                "top_count": F.coalesce(-F.col("top.rarity"), F.lit(0)),
            }
        )
        .drop("top")
    )
    zero_counts = dict.fromkeys(
        ["null_count", "none_count", "distinct_count", "top_count"], 0
    )
    return with_default_rows(
        profiles,
        ["column_name"],
        ({"column_name": name, **zero_counts} for name in df.columns),
    )


def diff_raw_snapshots(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Classify each encounter id as added, dropped, changed or unchanged from ``old_raw`` to ``new_raw``.

    The snapshots are compared as sets of staged rows, so drug columns and duplicate rows do not affect the status.
    """

    def fingerprint_snapshot(raw: DataFrame, is_new: bool) -> DataFrame:
        staged = stg_encounters(raw)
        fingerprinted = staged.withColumns(
            {**fingerprint(staged.columns), "is_new": F.lit(is_new)}
        )
        return fingerprinted.select("encounter_id", *FINGERPRINT_COLUMNS, "is_new")

    status = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "dropped")
        .when(F.col("all_on_both_sides"), "unchanged")
        .otherwise("changed")
    )
    return (
        fingerprint_snapshot(old_raw, is_new=False)
        .unionByName(fingerprint_snapshot(new_raw, is_new=True))
        .groupBy("encounter_id", *FINGERPRINT_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
        .withColumn("on_both_sides", F.expr("old_rows > 0 AND new_rows > 0"))
        .groupBy("encounter_id")
        .agg(
            F.bool_and("on_both_sides").alias("all_on_both_sides"),
            *rates.sum_columns("old_rows", "new_rows"),
        )
        .select("encounter_id", status.alias("status"), "old_rows", "new_rows")
    )
