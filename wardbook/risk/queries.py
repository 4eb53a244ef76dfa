"""Readmission model queries over a data directory. Fitted models are saved under the session's checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.inputs import open_inputs
from wardbook.models.marts import build_fact_from_raw
from wardbook.risk import clustering, effects, lace, monitoring, prediction, validation
from wardbook.sources.feed import get_current_stays
from wardbook.storage.scratch import new_scratch_path
from wardbook.storage.warehouse import Relation

TUNED_MODEL = Relation(
    "marts",
    "readmission_model",
    "The coefficients of the cross-validated readmission model.",
)


def readmission_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted readmission odds ratios for testing, medication change, risk flags, age group and category."""
    return effects.compute_odds_ratios(open_inputs(spark, data_dir).fact)


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk for each stay, with each factor's contribution relative to the average."""
    return effects.explain_risks(open_inputs(spark, data_dir).fact)


def a1c_testing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission with and without A1C testing, after balancing the two groups on case mix."""
    return effects.estimate_a1c_testing_effect(open_inputs(spark, data_dir).fact)


def hospital_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-standardized readmission rates per hospital, shrinking small hospitals toward the overall rate."""
    inputs = open_inputs(spark, data_dir)
    return effects.compute_standardized_rates(inputs.feed, inputs.hospitals)


def model_subgroup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate calibration and discrimination on held-out patients, overall and by race, gender and age group."""
    return validation.audit_subgroups(open_inputs(spark, data_dir).fact)


def model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation grouped by patient, save the refitted best model and return losses per penalty."""
    inputs = open_inputs(spark, data_dir)
    result = validation.cross_validate(inputs.fact)
    model_df = result.model.to_table(spark).selectExpr(
        "*", f"{result.best_penalty} AS penalty"
    )
    inputs.empty_warehouse().replace(TUNED_MODEL, model_df.coalesce(1))
    return result.losses


def readmission_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the readmission model, then score the stays of held-out patients."""
    return prediction.predict_stay_risks(
        open_inputs(spark, data_dir).raw, new_scratch_path(spark, "model")
    )


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calibration of held-out risk scores, and the cost and readmissions captured per follow-up threshold."""
    return monitoring.compute_calibration(readmission_risk_scores(spark, data_dir))


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the risk model's historical data and the current stays in the feed."""
    inputs = open_inputs(spark, data_dir)
    return monitoring.compute_feature_drift(
        inputs.fact, build_fact_from_raw(get_current_stays(inputs.feed))
    )


def lace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the LACE score and risk band for each stay, a standard clinical baseline that needs no training."""
    return lace.lace_scores(open_inputs(spark, data_dir).encounters)


def patient_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out patient's risk of ever having a 30-day readmission, as of their first stay."""
    return prediction.predict_patient_risks(
        open_inputs(spark, data_dir).raw, new_scratch_path(spark, "model")
    )


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five utilization profiles with k-means."""
    return clustering.cluster_by_utilization(open_inputs(spark, data_dir).patients)
