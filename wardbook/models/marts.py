"""The marts layer: the encounter fact table, and the patient and diagnosis-category dimensions that summarize it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ages, icd9, rates, sql
from wardbook.models.staging import stg_encounters
from wardbook.operators.reshape import create_local_table
from wardbook.storage.warehouse import Relation

FCT_ENCOUNTER = Relation(
    "marts",
    "fct_encounter",
    "Stays with age, primary diagnosis category, flags and outcomes.",
)
DIM_PATIENT = Relation(
    "marts",
    "dim_patient",
    "One row per patient: latest demographics and lifetime figures.",
)
DIM_DIAGNOSIS_CATEGORY = Relation(
    "marts",
    "dim_diagnosis_category",
    "The nine diagnosis categories and their figures.",
)

# The columns of the fact table, in order.
FACT_COLUMNS = (
    "encounter_id",
    "patient_id",
    "race",
    "gender",
    "age_bracket",
    "age_midpoint",
    "age_group",
    "weight_bracket",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "length_of_stay_days",
    "payer_code",
    "medical_specialty",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "num_outpatient_prior_year",
    "num_emergency_prior_year",
    "num_inpatient_prior_year",
    "num_diagnoses",
    "total_prior_year_encounters",
    "primary_diagnosis_icd9",
    "primary_diagnosis_category",
    "max_glucose_serum",
    "a1c_result",
    "a1c_tested_flag",
    "medication_changed_flag",
    "on_diabetes_medication_flag",
    "high_utilizer_flag",
    "long_stay_flag",
    "complex_case_flag",
    "readmitted_30d_flag",
    "readmitted_any_flag",
    "readmitted_raw",
)
CATEGORY_COLUMN = "primary_diagnosis_category"
OUTCOME_COLUMN = "readmitted_30d_flag"
DEMOGRAPHIC_COLUMNS = ("race", "gender", "age_bracket", "weight_bracket")

# The risk flags of a stay and their thresholds. Each is 0 when its input is null.
RISK_FLAGS = {
    "high_utilizer_flag": "total_prior_year_encounters > 2",
    "long_stay_flag": "length_of_stay_days > 7",
    "complex_case_flag": "num_diagnoses >= 8",
}

# Maximum encounter count per volume segment. The last segment starts at 11 and has no upper bound.
SEGMENT_LIMITS = {
    "Single-encounter": 1,
    "Repeat (2-5)": 5,
    "Frequent (6-10)": 10,
    "Very Frequent (10+)": None,
}
SEGMENTS = tuple(SEGMENT_LIMITS)

# The fact columns that the patient dimension averages.
UTILIZATION_MEASURES = ("length_of_stay_days", "num_medications", "num_lab_procedures")


def fct_encounter(encounters: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per staged encounter row, passing through the columns in ``keep``.

    Age and primary diagnosis are derived from the row itself instead of being joined back on ``encounter_id``.
    This needs one scan and no shuffle, works on streams, and avoids join fan-out on duplicate ids.
    """
    prior_visits = "CAST(num_outpatient_prior_year AS BIGINT) + num_emergency_prior_year + num_inpatient_prior_year"
    prepared = encounters.selectExpr(
        "*",
        f"{icd9.root('diagnosis_1_icd9')} AS primary_root",
        f"{prior_visits} AS total_prior_year_encounters",
    )
    derived = {
        "age_midpoint": ages.midpoint("age_bracket"),
        "age_group": ages.group("age_bracket"),
        "primary_diagnosis_icd9": "diagnosis_1_icd9",
        "primary_diagnosis_category": icd9.category("primary_root"),
        "a1c_tested_flag": sql.flag("a1c_result IS NOT NULL"),
        **{name: sql.flag(condition) for name, condition in RISK_FLAGS.items()},
    }
    columns = (
        f"{derived[name]} AS {name}" if name in derived else name
        for name in FACT_COLUMNS
    )
    return prepared.selectExpr(*columns, *keep)


def build_fact_from_raw(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build fact rows from raw encounters or feed messages."""
    return fct_encounter(stg_encounters(raw, keep), keep)


def assign_volume_segment(count_col: str) -> Column:
    """Map a patient's encounter count to a volume segment."""
    conditions = {
        name: f"{count_col} <= {max_count}"
        for name, max_count in SEGMENT_LIMITS.items()
        if max_count
    }
    return F.expr(sql.case_when(conditions, SEGMENTS[-1]))


def latest_demographics() -> Column:
    """Aggregate a patient's stays to a struct with the latest ``DEMOGRAPHIC_COLUMNS``; null if ``patient_id`` is null.

    Ties on the highest ``encounter_id`` go to the greatest demographic values, so the result is deterministic.
    """
    return F.max(
        F.when(
            F.col("patient_id").isNotNull(),
            F.struct("encounter_id", *DEMOGRAPHIC_COLUMNS),
        )
    )


def dim_patient(fact: DataFrame) -> DataFrame:
    """Build one row per patient with the latest demographics and lifetime totals, rates, means and flags.

    Everything comes from a single aggregation, so partial aggregation reduces hot patient keys before the only
    shuffle. Rows with a null ``patient_id`` are grouped into one row with null demographics.
    """
    totals = fact.groupBy("patient_id").agg(
        latest_demographics().alias("latest"),
        *rates.outcome_totals(),
        F.sum("readmitted_any_flag").alias("total_readmissions_any"),
        F.sum("a1c_tested_flag").alias("a1c_tests"),
        F.sum("medication_changed_flag").alias("medication_changes"),
        *(F.sum(name).alias(f"sum_{name}") for name in UTILIZATION_MEASURES),
        *(F.count(name).alias(f"count_{name}") for name in UTILIZATION_MEASURES),
        F.max("num_inpatient_prior_year").alias("max_inpatient_prior_year"),
        *(F.max(name).alias(f"ever_{name}") for name in RISK_FLAGS),
    )
    return totals.select(
        "patient_id",
        "latest.race",
        "latest.gender",
        "latest.age_bracket",
        F.expr(ages.midpoint("latest.age_bracket")).alias("age_midpoint"),
        F.when(
            F.col("patient_id").isNotNull(), F.expr(ages.group("latest.age_bracket"))
        ).alias("age_group"),
        "latest.weight_bracket",
        *rates.OUTCOME_TOTALS,
        "total_readmissions_any",
        rates.readmission_rate(),
        rates.percent("total_readmissions_any", "total_encounters").alias(
            "readmission_rate_any_pct"
        ),
        *(
            rates.exact_mean(f"sum_{name}", f"count_{name}").alias(f"avg_{name}")
            for name in UTILIZATION_MEASURES
        ),
        "max_inpatient_prior_year",
        rates.percent("a1c_tests", "total_encounters").alias("a1c_testing_rate_pct"),
        rates.percent("medication_changes", "total_encounters").alias(
            "med_change_rate_pct"
        ),
        *(f"ever_{name}" for name in RISK_FLAGS),
        assign_volume_segment("total_encounters").alias("patient_encounter_segment"),
    )


def category_totals(fact: DataFrame, *by: Column) -> DataFrame:
    """Compute the additive totals for the category dimension, with at most nine rows per ``by`` group."""
    return fact.groupBy(F.col(CATEGORY_COLUMN).alias("category_name"), *by).agg(
        *rates.outcome_totals(),
        F.coalesce(F.sum("length_of_stay_days"), F.lit(0)).alias("bed_days"),
        F.count("length_of_stay_days").alias("timed_encounters"),
    )


def build_category_dimension(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Join ``totals`` to all nine categories in display order. Empty categories get 0 encounters and null metrics."""
    categories = create_local_table(
        totals.sparkSession,
        [
            (entry.name, entry.range_label, entry.description, order)
            for order, entry in enumerate(icd9.CATEGORIES, 1)
        ],
        "category_name string, icd9_range string, clinical_description string, display_order int",
    )
    return (
        categories.join(
            F.broadcast(totals.filter("total_encounters > 0")), "category_name", "left"
        )
        .select(
            *categories.columns,
            F.coalesce("total_encounters", F.lit(0)).alias("total_encounters"),
            "total_readmissions_30d",
            rates.readmission_rate(),
            rates.exact_mean("bed_days", "timed_encounters").alias(
                "avg_length_of_stay_days"
            ),
            *keep,
        )
        .coalesce(1)
        .sortWithinPartitions("display_order")
    )


def dim_diagnosis_category(fact: DataFrame) -> DataFrame:
    """Compute volume, readmission rate and mean length of stay for the nine categories, aggregating before the join."""
    return build_category_dimension(category_totals(fact))
