"""Readmission estimates from the factor model: odds ratios, A1C testing effect and risk-standardized rates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.models.marts import CATEGORY_COLUMN, build_fact_from_raw
from wardbook.operators.reshape import create_local_table, with_default_rows
from wardbook.risk import logistic
from wardbook.sources.feed import get_current_stays
from wardbook.storage.scratch import stash

# Maps each factor to the output column for its odds multiplier.
EXPLANATION_COLUMNS = {
    "a1c_tested_flag": "a1c_factor",
    "medication_changed_flag": "med_change_factor",
    "high_utilizer_flag": "high_utilizer_factor",
    "long_stay_flag": "long_stay_factor",
    "complex_case_flag": "complex_case_factor",
    "age_group": "age_factor",
    "primary_diagnosis_category": "category_factor",
}


def compute_odds_ratios(fact: DataFrame) -> DataFrame:
    """Return each term's stay count, adjusted odds ratio and standard error on the log-odds scale."""
    counts = logistic.collect_sorted_counts(logistic.count_outcomes_by_factors(fact))
    model = logistic.fit(counts)
    stays_per_term = counts["stays"].to_numpy("int64") @ logistic.design(counts).astype(
        "int64"
    )
    names = (term.name for term in model.terms)
    return create_local_table(
        fact.sparkSession,
        zip(
            names,
            stays_per_term.tolist(),
            np.exp(model.coefficients).tolist(),
            model.std_errors.tolist(),
        ),
        "term string, term_encounters bigint, odds_ratio double, std_error double",
    )


def explain_risks(fact: DataFrame) -> DataFrame:
    """Decompose each stay's risk into baseline odds and one odds multiplier per factor.

    In a linear model, a factor's Shapley value is its log-odds contribution minus its mean contribution.
    """
    counts = logistic.collect_sorted_counts(logistic.count_outcomes_by_factors(fact))
    model = logistic.fit(counts)
    stays = counts["stays"].to_numpy(float)
    mean_contributions = (
        model.coefficients * (stays @ logistic.design(counts)) / max(1.0, stays.sum())
    )

    def odds_multiplier(factor: str) -> Column:
        mean = sum(
            value
            for term, value in zip(model.terms, mean_contributions.tolist())
            if term.factor == factor
        )
        return F.exp(model.log_odds(factor) - mean)

    return fact.select(
        "encounter_id",
        model.risk().alias("risk"),
        F.lit(float(np.exp(mean_contributions.sum()))).alias("base_odds"),
        *(
            odds_multiplier(factor).alias(name)
            for factor, name in EXPLANATION_COLUMNS.items()
        ),
    )


def estimate_a1c_testing_effect(fact: DataFrame) -> DataFrame:
    """Compare readmission rates with and without an A1C test, weighting each group to the overall case mix.

    Uses inverse propensity weighting. Medication change is not adjusted for because it can result from the test.
    """
    counts = stash(logistic.count_outcomes_by_factors(fact))
    is_tested = F.col("a1c_tested_flag") == 1
    treatment_counts = counts.withColumn(
        "events", F.when(is_tested, F.col("stays")).otherwise(0)
    )
    terms = [
        term
        for term in logistic.TERMS
        if term.factor not in ("a1c_tested_flag", "medication_changed_flag")
    ]
    propensity = logistic.fit(
        logistic.collect_sorted_counts(treatment_counts), terms
    ).risk()

    def sum_if(condition: Column, expression: str) -> Column:
        return F.sum(F.when(condition, F.expr(expression)).otherwise(0))

    def weighted_rate(condition: Column) -> Column:
        return F.try_divide(
            sum_if(condition, "weight * events"), sum_if(condition, "weight * stays")
        )

    comparison = (
        counts.withColumn(
            "weight", 1 / F.when(is_tested, propensity).otherwise(1 - propensity)
        )
        .withColumn(CATEGORY_COLUMN, F.explode(F.array(CATEGORY_COLUMN, F.lit("All"))))
        .groupBy(CATEGORY_COLUMN)
        .agg(
            sum_if(is_tested, "stays").alias("tested_encounters"),
            sum_if(~is_tested, "stays").alias("untested_encounters"),
            weighted_rate(is_tested).alias("tested_rate"),
            weighted_rate(~is_tested).alias("untested_rate"),
        )
        .withColumn("risk_ratio", rates.safe_divide("tested_rate", "untested_rate"))
    )
    default_row = {
        CATEGORY_COLUMN: "All",
        "tested_encounters": 0,
        "untested_encounters": 0,
    }
    return with_default_rows(comparison, [CATEGORY_COLUMN], [default_row])


def compute_standardized_rates(
    feed: DataFrame, hospitals: DataFrame, shrinkage: float = 20.0
) -> DataFrame:
    """Compute the risk-standardized readmission rate for each hospital in ``hospitals``.

    The model fits one effect per hospital, with shrinkage to keep small hospitals near the overall rate. The result
    is the overall rate times the ratio of predicted readmissions (with the hospital effect) to expected (without it).
    The aggregate has at most 1,440 rows per listed hospital, regardless of the number of stays.
    """
    stays = build_fact_from_raw(get_current_stays(feed), keep=["hospital_id"])
    counts = stash(
        logistic.count_outcomes_by_factors(stays, ["hospital_id"]).join(
            hospitals, "hospital_id", "left_semi"
        )
    )
    model = logistic.fit(
        logistic.collect_sorted_counts(counts),
        group="hospital_id",
        group_penalty=shrinkage,
    )
    effects = create_local_table(
        feed.sparkSession, model.effects.items(), "hospital_id bigint, effect double"
    )
    overall_rate = F.expr("sum(observed) OVER () / sum(total_encounters) OVER ()")
    return (
        counts.join(effects, "hospital_id")
        .groupBy("hospital_id")
        .agg(
            F.sum("stays").alias("total_encounters"),
            F.sum("events").alias("observed"),
            F.sum(F.col("stays") * model.risk(effect=F.col("effect"))).alias(
                "predicted"
            ),
            F.sum(F.col("stays") * model.risk()).alias("expected"),
        )
        .withColumn(
            "standardized_rate", F.col("predicted") / F.col("expected") * overall_rate
        )
    )
