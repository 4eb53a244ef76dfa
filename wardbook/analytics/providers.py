"""Case-mix-adjusted comparisons of specialties and hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import clock, rates
from wardbook.models.marts import CATEGORY_COLUMN, build_fact_from_raw
from wardbook.operators.joins import with_group_totals
from wardbook.sources.feed import get_current_stays
from wardbook.storage.scratch import stash

# The columns that define a case-mix stratum; there are at most 90 strata.
STRATUM_COLUMNS = (CATEGORY_COLUMN, "age_group", "high_utilizer_flag")

_HOSPITAL_COLUMNS = ("hospital_id", "hospital_name", "peer_group")
_FLOAT_TOLERANCE = 1e-6


def specialty_rates(fact: DataFrame) -> DataFrame:
    """Compute each specialty's crude readmission rate and its rate directly standardized to the overall case mix.

    ``covered_weight`` is the total case-mix weight of the strata in which the specialty has at least one stay.
    """
    stratum_totals = stash(
        fact.groupBy("medical_specialty", *STRATUM_COLUMNS).agg(*rates.outcome_totals())
    )
    weights = (
        stratum_totals.groupBy(*STRATUM_COLUMNS)
        .agg(F.sum("total_encounters").alias("stays"))
        .selectExpr(*STRATUM_COLUMNS, "stays / sum(stays) OVER () AS weight")
    )
    return (
        stratum_totals.join(F.broadcast(weights), list(STRATUM_COLUMNS))
        .groupBy("medical_specialty")
        .agg(
            *rates.sum_columns(*rates.OUTCOME_TOTALS),
            rates.pooled_rate().alias("crude_rate"),
            F.sum("weight").alias("covered_weight"),
            F.expr(
                "sum(weight * total_readmissions_30d / total_encounters) / sum(weight)"
            ).alias("adjusted_rate"),
        )
    )


def excess_readmissions(feed: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compare each hospital's observed readmissions with those expected for its case mix at the overall rates."""
    count_columns = ["total_encounters", "observed", "expected"]
    totals = (
        _benchmarked_strata(feed)
        .groupBy("hospital_id")
        .agg(*rates.sum_columns(*count_columns))
    )
    peer_window = Window.partitionBy("peer_group")
    return (
        hospitals.select(*_HOSPITAL_COLUMNS)
        .join(totals, "hospital_id", "left")
        .fillna(0, count_columns)
        .withColumn("excess_ratio", F.try_divide("observed", "expected"))
        .withColumn(
            "peer_ratio",
            F.try_divide(
                F.sum("observed").over(peer_window), F.sum("expected").over(peer_window)
            ),
        )
        .withColumn(
            "above_benchmark", F.col("observed") - F.col("expected") > _FLOAT_TOLERANCE
        )
    )


def estimate_penalties(
    feed: DataFrame,
    hospitals: DataFrame,
    min_stays: int = 25,
    max_reduction: float = 0.03,
) -> DataFrame:
    """Estimate each hospital's fractional payment reduction under a Medicare-style readmission penalty.

    A diagnosis category is measured if the hospital has at least ``min_stays`` stays in it. Its penalty is the
    excess of its observed-to-expected readmission ratio over the peer group median, weighted by its share of
    the hospital's stays as a proxy for its share of payments.
    """
    per_category = (
        _benchmarked_strata(feed)
        .groupBy("hospital_id", CATEGORY_COLUMN)
        .agg(*rates.sum_columns("total_encounters", "observed", "expected"))
        .withColumn(
            "ratio",
            F.when(
                F.col("total_encounters") >= min_stays,
                F.try_divide("observed", "expected"),
            ),
        )
    )
    peer_median = F.percentile("ratio", 0.5).over(
        Window.partitionBy("peer_group", CATEGORY_COLUMN)
    )
    excess = F.col("ratio") - F.col("peer_median")
    reduction = F.coalesce(
        rates.safe_divide("sum(total_encounters * excess)", "sum(total_encounters)"),
        F.lit(0.0),
    )
    return (
        hospitals.join(per_category, "hospital_id", "left")
        .withColumn("peer_median", peer_median)
        .withColumn("excess", F.when(excess > _FLOAT_TOLERANCE, excess))
        .groupBy(*_HOSPITAL_COLUMNS)
        .agg(
            F.coalesce(F.sum("total_encounters"), F.lit(0)).alias("total_encounters"),
            F.count("ratio").alias("measured_categories"),
            F.count("excess").alias("penalized_categories"),
            F.least(reduction, F.lit(max_reduction)).alias("payment_reduction"),
        )
    )


def monthly_trend(feed: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute each hospital's readmission rate by discharge month and over a trailing window of calendar months."""
    stays = build_fact_from_raw(
        get_current_stays(feed), keep=["hospital_id", "discharged_at"]
    )
    month_index = F.year("discharge_month") * 12 + F.month("discharge_month")
    trailing_window = (
        Window.partitionBy("hospital_id")
        .orderBy(month_index)
        .rangeBetween(1 - window_months, 0)
    )
    return (
        stays.dropna(subset=["hospital_id", "discharged_at"])
        .groupBy(
            "hospital_id", clock.month_start("discharged_at").alias("discharge_month")
        )
        .agg(*rates.outcome_totals())
        .select(
            "*",
            rates.readmission_rate(),
            F.sum("total_encounters")
            .over(trailing_window)
            .alias("trailing_encounters"),
            F.sum("total_readmissions_30d")
            .over(trailing_window)
            .alias("trailing_readmissions"),
        )
        .withColumn(
            "trailing_rate_pct",
            rates.percent("trailing_readmissions", "trailing_encounters"),
        )
    )


def _benchmarked_strata(feed: DataFrame) -> DataFrame:
    """Return current stay counts and ``observed`` and ``expected`` readmissions per hospital and stratum.

    Expected readmissions are based on the stratum's overall rate.
    """
    stays = build_fact_from_raw(get_current_stays(feed), keep=["hospital_id"])
    stratum_totals = stash(
        stays.groupBy("hospital_id", *STRATUM_COLUMNS).agg(*rates.outcome_totals())
    )
    return (
        with_group_totals(
            stratum_totals, STRATUM_COLUMNS, benchmark=rates.pooled_rate()
        )
        .withColumnRenamed("total_readmissions_30d", "observed")
        .withColumn("expected", F.col("total_encounters") * F.col("benchmark"))
    )
