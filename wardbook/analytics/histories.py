"""Longitudinal reports over each patient's stays.

Each report takes the raw table and uses its deduplicated stays (see :mod:`wardbook.models.stays`). Ascending
``encounter_id`` gives the chronological order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import medications, rates, sql
from wardbook.models.marts import CATEGORY_COLUMN, DEMOGRAPHIC_COLUMNS, OUTCOME_COLUMN
from wardbook.models.stays import build_patient_timelines
from wardbook.operators.timelines import first_after, last_before, sum_after, sum_before
from wardbook.sources.code_lists import FINAL_DISPOSITIONS


def build_index_cohort(raw: DataFrame) -> DataFrame:
    """Return each patient's first readmission-eligible stay and the number of subsequent stays."""
    attributes = (
        "age_group",
        CATEGORY_COLUMN,
        "a1c_tested_flag",
        "medication_changed_flag",
        OUTCOME_COLUMN,
    )
    eligible = F.when(
        F.col("discharge_disposition_id").isin(*FINAL_DISPOSITIONS), 0
    ).otherwise(1)
    return (
        build_patient_timelines(raw, *attributes, eligible=eligible)
        .scan(
            eligible_before=sum_before(F.col("eligible")),
            later_stays=sum_after(F.lit(1)),
        )
        .rows.filter("eligible = 1 AND eligible_before = 0")
        .select("patient_id", "encounter_id", *attributes, "later_stays")
    )


def build_prior_stay_features(raw: DataFrame) -> DataFrame:
    """Build point-in-time features from each patient's prior stays, with no leakage from current or later stays."""
    features = {
        "earlier_stays": sum_before(F.lit(1)),
        "earlier_readmissions_30d": sum_before(F.col(OUTCOME_COLUMN)),
        "earlier_bed_days": sum_before(F.col("length_of_stay_days")),
        "previous_category": last_before(F.col(CATEGORY_COLUMN)),
        "last_a1c_result": last_before(F.col("a1c_result")),
    }
    # The readmission streak resets at each stay that was not followed by a readmission.
    stay_count_at_reset = F.when(F.col(OUTCOME_COLUMN) == 0, F.col("earlier_stays") + 1)
    streak = F.col("earlier_stays") - F.coalesce("stays_before_streak", F.lit(0))
    return (
        build_patient_timelines(
            raw, OUTCOME_COLUMN, "length_of_stay_days", CATEGORY_COLUMN, "a1c_result"
        )
        .scan(**features)
        .scan(stays_before_streak=last_before(stay_count_at_reset))
        .rows.select(
            "encounter_id", "patient_id", *features, streak.alias("readmission_streak")
        )
    )


def diagnosis_transitions(raw: DataFrame) -> DataFrame:
    """Count transitions between the primary diagnosis categories of consecutive stays."""
    code_column = "primary_diagnosis_icd9"
    previous = F.col("previous")
    return (
        build_patient_timelines(raw, CATEGORY_COLUMN, code_column, OUTCOME_COLUMN)
        .scan(
            previous=last_before(F.struct(CATEGORY_COLUMN, code_column, OUTCOME_COLUMN))
        )
        .rows.filter(previous.isNotNull())
        .groupBy(
            previous[CATEGORY_COLUMN].alias("from_category"),
            F.col(CATEGORY_COLUMN).alias("to_category"),
        )
        .agg(
            F.count("*").alias("stay_pairs"),
            F.sum(previous[OUTCOME_COLUMN]).alias("pairs_within_30d"),
            F.count_if(previous[code_column] == F.col(code_column)).alias(
                "same_code_pairs"
            ),
        )
        .withColumn(
            "departures", F.sum("stay_pairs").over(Window.partitionBy("from_category"))
        )
        .withColumn("transition_pct", rates.percent("stay_pairs", "departures"))
        .drop("departures")
    )


def demographic_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of patient demographics. Reverting to earlier values starts a new version."""
    demographics = F.struct(*DEMOGRAPHIC_COLUMNS)
    is_new_version = ~demographics.eqNullSafe(F.col("previous"))
    return (
        build_patient_timelines(raw, *DEMOGRAPHIC_COLUMNS)
        .scan(previous=last_before(demographics), later_stays=sum_after(F.lit(1)))
        .scan(
            next_start=first_after(
                F.when(is_new_version, F.struct("encounter_id", "later_stays"))
            ),
            earlier_versions=sum_before(is_new_version.cast("int")),
        )
        .rows.filter(is_new_version)
        .selectExpr(
            "patient_id",
            "CAST(earlier_versions + 1 AS INT) AS version_no",
            *DEMOGRAPHIC_COLUMNS,
            "encounter_id AS from_encounter_id",
            "next_start.encounter_id AS to_encounter_id",
            "next_start IS NULL AS is_current",
            "later_stays - coalesce(next_start.later_stays, -1) AS total_stays",
        )
    )


def medication_switches(raw: DataFrame) -> DataFrame:
    """Count each drug's starts, stops and continuations between consecutive stays, with the later stay's outcome."""
    in_previous = F.expr(sql.has_bit("taken_before", "drug_bit"))
    in_current = F.expr(sql.has_bit("taken", "drug_bit"))
    kind = (
        F.when(in_previous & in_current, "continued")
        .when(in_current, "started")
        .when(in_previous, "stopped")
        .otherwise("never")
    )
    regimen_pairs = (
        build_patient_timelines(
            raw,
            OUTCOME_COLUMN,
            taken=F.expr(medications.drug_bitmask(medications.is_taken)),
        )
        .scan(taken_before=last_before(F.col("taken")))
        .rows.filter("taken_before IS NOT NULL")
        .groupBy("taken_before", "taken")
        .agg(
            F.count("*").alias("stay_pairs"),
            F.sum(OUTCOME_COLUMN).alias("total_readmissions_30d"),
        )
    )
    return (
        regimen_pairs.selectExpr("*", medications.explode_drugs())
        .groupBy("medication_name", kind.alias("switch_kind"))
        .agg(*rates.sum_columns("stay_pairs", "total_readmissions_30d"))
        .withColumn(
            "readmission_rate_30d_pct",
            rates.percent("total_readmissions_30d", "stay_pairs"),
        )
    )
