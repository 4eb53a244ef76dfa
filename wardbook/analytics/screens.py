"""Univariate screening of stay attributes for association with 30-day readmission."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.models.marts import OUTCOME_COLUMN, RISK_FLAGS
from wardbook.operators.discrimination import roc_auc, build_score_histogram
from wardbook.operators.joins import with_group_totals
from wardbook.operators.reshape import with_default_rows
from wardbook.storage.scratch import stash

CATEGORICAL_FACTORS = (
    "race",
    "gender",
    "age_group",
    "payer_code",
    "medical_specialty",
    "admission_type_id",
    "discharge_disposition_id",
    "admission_source_id",
    "primary_diagnosis_category",
    "a1c_result",
    "max_glucose_serum",
    "medication_changed_flag",
    *RISK_FLAGS,
)
NUMERIC_FACTORS = (
    "age_midpoint",
    "length_of_stay_days",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "num_outpatient_prior_year",
    "num_emergency_prior_year",
    "num_inpatient_prior_year",
    "num_diagnoses",
    "total_prior_year_encounters",
)


def screen_categorical_factors(
    fact_df: DataFrame, factors: Sequence[str] = CATEGORICAL_FACTORS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per factor (null if it is constant). Null counts as a level."""
    level_counts_df = stash(
        _unpivot_factors(fact_df, factors, "string")
        .groupBy("factor", "value")
        .agg(*rates.outcome_totals())
    )
    # With a binary outcome, both cells of a level deviate from their expected counts by the same amount.
    deviation = F.expr(
        "pow(total_readmissions_30d - total_encounters * rate, 2) / total_encounters"
    )
    stats_df = (
        with_group_totals(level_counts_df, ["factor"], rate=rates.pooled_rate())
        .groupBy("factor", "rate")
        .agg(
            F.count("*").alias("levels"),
            F.sum("total_encounters").alias("stays"),
            F.sum(deviation).alias("spread"),
        )
        .withColumn(
            "chi_square",
            F.when(
                F.col("levels") > 1, rates.safe_divide("spread", "rate * (1 - rate)")
            ),
        )
        .selectExpr(
            "factor", "levels", "chi_square", "sqrt(chi_square / stays) AS cramers_v"
        )
    )
    return with_default_rows(
        stats_df, ["factor"], ({"factor": name, "levels": 0} for name in factors)
    )


def screen_numeric_factors(
    fact_df: DataFrame, factors: Sequence[str] = NUMERIC_FACTORS
) -> DataFrame:
    """Compute means by outcome, exact ROC AUC and point-biserial correlation for each integer factor."""
    values_df = _unpivot_factors(fact_df, factors, "bigint").filter("value IS NOT NULL")
    factor_window = Window.partitionBy("factor")
    point_biserial = F.expr(
        "(mean_readmitted - mean_other) * sqrt(try_divide(outcome_squares, value_squares))"
    )
    stats_df = (
        build_score_histogram(values_df, ["factor"], "value", OUTCOME_COLUMN)
        .withColumns(
            {
                "stays": F.col("positives") + F.col("negatives"),
                "value": F.col("value").cast("double"),
            }
        )
        .withColumn(
            "mean",
            F.sum(F.col("value") * F.col("stays")).over(factor_window)
            / F.sum("stays").over(factor_window),
        )
        .groupBy("factor")
        .agg(
            F.sum("stays").alias("total_encounters"),
            rates.safe_divide("sum(value * positives)", "sum(positives)").alias(
                "mean_readmitted"
            ),
            rates.safe_divide("sum(value * negatives)", "sum(negatives)").alias(
                "mean_other"
            ),
            roc_auc().alias("auc"),
            F.expr("sum(positives) / sum(stays) * sum(negatives)").alias(
                "outcome_squares"
            ),
            F.expr("IF(count(*) > 1, sum(stays * pow(value - mean, 2)), 0)").alias(
                "value_squares"
            ),
        )
        .withColumn("correlation", point_biserial)
        .drop("outcome_squares", "value_squares")
    )
    return with_default_rows(
        stats_df,
        ["factor"],
        ({"factor": name, "total_encounters": 0} for name in factors),
    )


def _unpivot_factors(
    fact_df: DataFrame, factors: Sequence[str], data_type: str
) -> DataFrame:
    typed_df = fact_df.select(
        OUTCOME_COLUMN, *(F.col(name).cast(data_type) for name in factors)
    )
    return typed_df.unpivot(OUTCOME_COLUMN, list(factors), "factor", "value")
