"""Named analytics queries that build reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.analytics import (
    comorbidity,
    costs,
    dashboards,
    diagnoses,
    drilldown,
    estimates,
    histories,
    patients,
    providers,
    screens,
    timing,
    treatments,
)
from wardbook.inputs import open_inputs
from wardbook.storage.warehouse import Relation

DRILLDOWN = Relation(
    "marts",
    "readmission_drilldown",
    "Readmission figures with subtotals, for dashboards.",
)
ENCOUNTER_EXPORT = Relation(
    "marts",
    "labeled_encounter_export",
    "The fact with readable labels, for dashboards.",
)


def readmission_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline KPIs: volume, readmission rates, quality measures and risk flags."""
    return dashboards.compute_kpis(open_inputs(spark, data_dir).fact)


def readmission_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return readmission metrics for every drill-down over category, age group, gender and race."""
    inputs = open_inputs(spark, data_dir)
    return inputs.empty_warehouse().replace(
        DRILLDOWN, drilldown.build_drilldown(inputs.fact)
    )


def labeled_encounter_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized fact table for dashboards, with labels, patient segment and category order."""
    inputs = open_inputs(spark, data_dir)
    export_df = dashboards.label_encounters(
        inputs.fact, inputs.patients, inputs.code_entries
    )
    return inputs.empty_warehouse().replace(ENCOUNTER_EXPORT, export_df)


def readmission_by_admission_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates per admission type, discharge disposition and admission source."""
    inputs = open_inputs(spark, data_dir)
    return dashboards.readmissions_by_admission_context(
        inputs.fact, inputs.code_entries
    )


def a1c_testing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readmissions by A1C testing and treatment response within each diagnosis category."""
    return dashboards.a1c_outcomes(open_inputs(spark, data_dir).fact)


def length_of_stay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles and outlier counts per diagnosis category and age group."""
    return dashboards.length_of_stay_percentiles(open_inputs(spark, data_dir).fact)


def demographic_disparities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates by race, gender and age group, with confidence intervals."""
    return dashboards.readmission_disparities(open_inputs(spark, data_dir).fact)


def patient_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize patients, stays and readmissions by volume segment and age group."""
    return patients.summarize_segments(open_inputs(spark, data_dir).patients)


def top_readmitted_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequently readmitted patients per age group, as a worklist for care managers."""
    return patients.most_readmitted(open_inputs(spark, data_dir).patients)


def readmission_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stays and readmissions for each percentile of patients ranked by volume."""
    return patients.utilization_concentration(open_inputs(spark, data_dir).patients)


def patient_modal_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's most frequent demographic values and flag conflicting records."""
    return patients.modal_demographics(open_inputs(spark, data_dir).fact)


def index_encounter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cohort of independent stays: each patient's first stay not ending in death or end-of-life care."""
    return histories.build_index_cohort(open_inputs(spark, data_dir).raw)


def patient_history_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay with the patient's prior stays, readmissions, bed days and last A1C result."""
    return histories.build_prior_stay_features(open_inputs(spark, data_dir).raw)


def diagnosis_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between the primary diagnosis categories of a patient's consecutive stays."""
    return histories.diagnosis_transitions(open_inputs(spark, data_dir).raw)


def patient_demographic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of the patient dimension: one version per period of unchanged demographics."""
    return histories.demographic_history(open_inputs(spark, data_dir).raw)


def medication_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each drug is started, stopped or continued between stays, with the subsequent outcome."""
    return histories.medication_switches(open_inputs(spark, data_dir).raw)


def any_position_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounters and readmissions per diagnosis code, in any diagnosis position."""
    return diagnoses.any_position_counts(open_inputs(spark, data_dir).encounters)


def diagnosis_position_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates per combination of first, second and third diagnosis categories."""
    return diagnoses.position_patterns(open_inputs(spark, data_dir).encounters)


def top_codes_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten primary diagnosis codes by readmission count in each category."""
    return diagnoses.top_codes(open_inputs(spark, data_dir).fact)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of co-occurring diagnosis codes, with their lift and outcomes."""
    return comorbidity.find_code_pairs(open_inputs(spark, data_dir).encounters)


def comorbidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of strongly co-occurring diagnosis codes."""
    return comorbidity.find_code_clusters(open_inputs(spark, data_dir).encounters)


def medication_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and readmission rates per drug and dose status, compared with not taking the drug."""
    return treatments.medication_outcomes(open_inputs(spark, data_dir).raw)


def encounter_medication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each encounter's regimen, drug count and dose changes."""
    return treatments.build_regimens(open_inputs(spark, data_dir).raw)


def medication_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each drug is taken and adjusted per diagnosis category."""
    return treatments.medication_by_diagnosis(open_inputs(spark, data_dir).raw)


def frequent_treatment_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of drugs and diagnosis categories, with their readmission counts."""
    return treatments.frequent_patterns(open_inputs(spark, data_dir).raw)


def categorical_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each categorical attribute of a stay and readmission."""
    return screens.screen_categorical_factors(open_inputs(spark, data_dir).fact)


def numeric_factor_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each numeric attribute discriminates between readmitted and other stays."""
    return screens.screen_numeric_factors(open_inputs(spark, data_dir).fact)


def risk_adjusted_specialty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates per admitting specialty, standardized to the overall case mix."""
    return providers.specialty_rates(open_inputs(spark, data_dir).fact)


def hospital_excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify hospitals whose readmissions exceed what the overall rates predict for their case mix."""
    inputs = open_inputs(spark, data_dir)
    return providers.excess_readmissions(inputs.feed, inputs.hospitals)


def hospital_penalty_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's payment reduction for excess readmissions relative to its peer group."""
    inputs = open_inputs(spark, data_dir)
    return providers.estimate_penalties(inputs.feed, inputs.hospitals)


def hospital_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's readmission rate by discharge month and over the trailing twelve months."""
    return providers.monthly_trend(open_inputs(spark, data_dir).feed)


def dated_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive readmissions from admission and discharge timestamps to audit the reported outcome."""
    return timing.dated_readmissions(open_inputs(spark, data_dir).feed)


def readmission_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute 30-day readmission costs to the hospital and diagnosis category of the preceding discharge."""
    inputs = open_inputs(spark, data_dir)
    return costs.readmission_costs(inputs.feed, inputs.payments)


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share readmitted by each day after discharge, per diagnosis category."""
    return timing.time_to_readmission(open_inputs(spark, data_dir).feed)


def restated_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare first-reported monthly counts with those restated after late messages, corrections and deletes."""
    return timing.restated_counts(open_inputs(spark, data_dir).feed)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patient counts per diagnosis code, per category and overall."""
    return estimates.estimate_distinct_patients(open_inputs(spark, data_dir).encounters)


def approx_cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients shared by each pair of diagnosis categories."""
    return estimates.estimate_cohort_overlap(open_inputs(spark, data_dir).encounters)


def approx_patient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of patients' lifetime bed days, lab tests and medications per age group."""
    return estimates.estimate_lifetime_quantiles(open_inputs(spark, data_dir).fact)


def approx_frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent pairs of first and second diagnoses, with a known error bound."""
    return estimates.estimate_frequent_code_pairs(
        open_inputs(spark, data_dir).encounters
    )


def bootstrap_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence intervals for each category's readmission rate, resampling at the patient level."""
    return estimates.bootstrap_intervals(open_inputs(spark, data_dir).fact)
