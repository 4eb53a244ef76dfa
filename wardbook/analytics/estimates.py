"""Estimates with known error bounds: mergeable sketches that avoid large shuffles, and bootstrap intervals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ages, icd9, rates
from wardbook.models.marts import (
    CATEGORY_COLUMN,
    UTILIZATION_MEASURES,
    latest_demographics,
)
from wardbook.models.staging import DIAGNOSIS_COLUMNS, UNPIVOT_DIAGNOSES_EXPR
from wardbook.operators.reshape import with_default_rows

# Log2 of the sketch sizes. Both give a standard error of about 0.6% or less.
_HLL_LG_K = 15
_THETA_LG_K = 15


def estimate_distinct_patients(encounters: DataFrame) -> DataFrame:
    """Estimate distinct patients per code, per category and overall by merging per-code HyperLogLog sketches."""
    per_code = (
        _unpivot_patient_diagnoses(encounters)
        .groupBy("icd9_code")
        .agg(
            F.count("*").alias("diagnoses"),
            F.hll_sketch_agg("patient_id", _HLL_LG_K).alias("sketch"),
        )
    )
    keys = ["count_level", "diagnosis_category", "icd9_code"]
    level = (
        F.when(F.grouping_id() == 0, "code")
        .when(F.grouping_id() == 1, "category")
        .otherwise("total")
    )
    counts = (
        icd9.with_categories(per_code, {"diagnosis_category": "icd9_code"})
        .rollup("diagnosis_category", "icd9_code")
        .agg(
            level.alias("count_level"),
            F.sum("diagnoses").alias("diagnoses"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_patients"),
        )
        .select(*keys, "diagnoses", "approx_patients")
    )
    return with_default_rows(
        counts, keys, [{"count_level": "total", "diagnoses": 0, "approx_patients": 0}]
    )


def estimate_cohort_overlap(encounters: DataFrame) -> DataFrame:
    """Estimate patient cohort union and intersection sizes for each pair of categories from nine theta sketches."""

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    cohorts = (
        icd9.with_categories(
            _unpivot_patient_diagnoses(encounters), {"category": "icd9_code"}
        )
        .groupBy("category")
        .agg(F.theta_sketch_agg("patient_id", _THETA_LG_K).alias("sketch"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("category", "sketch"))).alias(
                "sketches"
            )
        )
    )
    pairs = ", ".join(
        f"struct('{left}', '{right}')"
        for left, right in combinations(sorted(icd9.CATEGORY_NAMES), 2)
    )
    a = F.expr("sketches[category_a]")
    b = F.expr("sketches[category_b]")
    return cohorts.selectExpr(
        "sketches", f"inline(array({pairs})) AS (category_a, category_b)"
    ).select(
        "category_a",
        "category_b",
        F.greatest(
            estimate(F.theta_union(a, b, _THETA_LG_K)), estimate(a), estimate(b)
        ).alias("approx_either"),
        F.least(estimate(F.theta_intersection(a, b)), estimate(a), estimate(b)).alias(
            "approx_both"
        ),
    )


def estimate_lifetime_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of patients' lifetime totals per age group, with a rank error of at most 0.05%."""
    estimates = F.percentile_approx(
        "total", [rank / 100 for rank in percentiles], accuracy=2_000
    )
    return (
        fact.where("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            latest_demographics().alias("latest"),
            *rates.sum_columns(*UTILIZATION_MEASURES),
        )
        .withColumn("age_group", F.expr(ages.group("latest.age_bracket")))
        .unpivot("age_group", list(UTILIZATION_MEASURES), "measure", "total")
        .where("total IS NOT NULL")
        .groupBy("age_group", "measure")
        .agg(
            F.count("*").alias("total_patients"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("at"),
        )
        .select(
            "age_group",
            "measure",
            "total_patients",
            F.explode("at").alias("percentile", "approx_total"),
        )
        .select("age_group", "measure", "percentile", "total_patients", "approx_total")
    )


def estimate_frequent_code_pairs(
    encounters: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find frequent (first, second) diagnosis code pairs using a Misra-Gries sketch.

    The minimum support is ``1 / support_denominator``. Counts are never underestimated, and are overestimated by
    less than half that threshold. There are no false negatives, and no pair below half the threshold is returned.
    """
    first_code = DIAGNOSIS_COLUMNS[1]
    second_code = DIAGNOSIS_COLUMNS[2]
    # The sketch only accepts scalar values, so encode each pair as a string prefixed with its first code's length.
    encoded_pair = f"concat(length({first_code}), ':', {first_code}, {second_code})"
    return (
        encounters.dropna(subset=[first_code, second_code])
        .agg(
            F.expr(
                f"approx_top_k({encoded_pair}, {2 * support_denominator}, {10 * support_denominator})"
            ).alias("top"),
            F.count("*").alias("all_encounters"),
        )
        .selectExpr("inline(top) AS (combination, approx_encounters)", "all_encounters")
        .where(
            F.col("approx_encounters") * support_denominator >= F.col("all_encounters")
        )
        .withColumn("parts", F.split("combination", ":", 2))
        .selectExpr(
            "left(parts[1], CAST(parts[0] AS INT)) AS diag_1",
            "substr(parts[1], CAST(parts[0] AS INT) + 1) AS diag_2",
            "approx_encounters",
            "all_encounters",
        )
    )


def bootstrap_intervals(
    fact: DataFrame, num_resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Compute each category's readmission rate with a patient-level bootstrap standard error and 95% interval.

    A Poisson bootstrap gives each patient a Poisson(1) weight. Patients with the same stay and readmission counts
    are interchangeable, and *m* of them have a combined Poisson(*m*) weight, so the resampling cost is
    independent of the number of patients.
    """

    @F.pandas_udf("array<bigint>")
    def sample_poisson_weights(
        patient_counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        rngs = (np.random.default_rng(int(group_seed) % 2**64) for group_seed in seeds)
        return pd.Series(
            [
                rng.poisson(count, num_resamples)
                for rng, count in zip(rngs, patient_counts)
            ],
            dtype=object,
        )

    def weighted_rate(weight: str) -> Column:
        return rates.safe_divide(
            f"sum({weight} * total_readmissions_30d)",
            f"sum({weight} * total_encounters)",
        )

    group_keys = (CATEGORY_COLUMN, *rates.OUTCOME_TOTALS)
    patient_groups = (
        fact.where("patient_id IS NOT NULL")
        .groupBy(CATEGORY_COLUMN, "patient_id")
        .agg(*rates.outcome_totals())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("patients"))
    )
    weights = sample_poisson_weights("patients", F.xxhash64(F.lit(seed), *group_keys))
    return (
        patient_groups.select("*", F.posexplode(weights).alias("resample", "drawn"))
        .groupBy(CATEGORY_COLUMN, "resample")
        .agg(
            F.sum("patients").alias("total_patients"),
            weighted_rate("patients").alias("readmission_rate"),
            weighted_rate("drawn").alias("resampled_rate"),
        )
        .groupBy(CATEGORY_COLUMN, "total_patients", "readmission_rate")
        .agg(
            F.stddev("resampled_rate").alias("std_error"),
            F.percentile("resampled_rate", 0.025).alias("rate_low"),
            F.percentile("resampled_rate", 0.975).alias("rate_high"),
        )
    )


def _unpivot_patient_diagnoses(encounters: DataFrame) -> DataFrame:
    diagnoses = encounters.where("patient_id IS NOT NULL").selectExpr(
        "patient_id", UNPIVOT_DIAGNOSES_EXPR
    )
    return diagnoses.where("icd9_code IS NOT NULL")
