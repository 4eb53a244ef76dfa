"""Summaries and exports that feed the readmission dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import icd9, rates, sql
from wardbook.models.marts import CATEGORY_COLUMN, OUTCOME_COLUMN, SEGMENTS
from wardbook.operators.joins import lookup_join, with_group_totals
from wardbook.sources.code_lists import SECTIONS, get_code_labels
from wardbook.storage.scratch import SizedDataFrame, materialize_with_size

# Maps each percentage KPI to the flag column that it averages.
KPI_FLAGS = {
    "readmission_rate_30d_pct": "readmitted_30d_flag",
    "readmission_rate_any_pct": "readmitted_any_flag",
    "a1c_testing_rate_pct": "a1c_tested_flag",
    "med_change_rate_pct": "medication_changed_flag",
    "high_utilizer_pct": "high_utilizer_flag",
    "long_stay_pct": "long_stay_flag",
    "complex_case_pct": "complex_case_flag",
}


def compute_kpis(fact: DataFrame) -> DataFrame:
    """Compute the dashboard KPIs as a single row. For empty input, totals are 0 and all other metrics are null."""
    return fact.agg(
        F.count("*").alias("total_encounters"),
        F.count_distinct("patient_id").alias("total_patients"),
        F.coalesce(F.sum(OUTCOME_COLUMN), F.lit(0)).alias("total_readmissions_30d"),
        *(
            rates.percent(f"sum({flag})", "count(*)").alias(name)
            for name, flag in KPI_FLAGS.items()
        ),
        rates.exact_mean(
            "sum(length_of_stay_days)", "count(length_of_stay_days)"
        ).alias("avg_length_of_stay_days"),
    )


def label_encounters(
    fact: DataFrame, patients: DataFrame, code_entries: DataFrame
) -> DataFrame:
    """Enrich the fact table with admission and discharge labels, patient segment and category display order.

    The lookups never add or drop rows. Most patients have a single stay, so the segment lookup only includes
    patients with multiple stays.
    """
    segment = F.col("patient_encounter_segment")
    single_stay_segment = SEGMENTS[0]
    multi_stay_patients = patients.filter(segment != single_stay_segment).select(
        "patient_id", segment
    )
    enriched = lookup_join(fact, multi_stay_patients, ["patient_id"])

    labels = materialize_with_size(get_code_labels(code_entries))
    for section in SECTIONS:
        section_labels = labels.rows.filter(F.col("section") == section)
        lookup = section_labels.select(
            F.col("code").alias(f"{section}_id"), F.col("description").alias(section)
        )
        enriched = lookup_join(
            enriched, SizedDataFrame(lookup, labels.size_in_bytes), [f"{section}_id"]
        )

    resolved_segment = F.when(
        F.col("patient_id").isNotNull(), F.coalesce(segment, F.lit(single_stay_segment))
    )
    return enriched.select(
        *fact.columns,
        *SECTIONS,
        resolved_segment.alias("patient_encounter_segment"),
        F.expr(icd9.display_order(CATEGORY_COLUMN)).alias("display_order"),
    )


def readmissions_by_admission_context(
    fact: DataFrame, code_entries: DataFrame
) -> DataFrame:
    """Aggregate readmissions by admission type, disposition and source, including unlabeled and unused codes."""
    unpivot_expr = sql.stack(
        {section: f"{section}_id" for section in SECTIONS}, "section", "code"
    )
    totals = (
        fact.selectExpr(unpivot_expr, OUTCOME_COLUMN)
        .groupBy("section", "code")
        .agg(*rates.outcome_totals())
    )
    labels = get_code_labels(code_entries).withColumn("listed", F.lit(True))
    return (
        totals.join(labels, ["section", "code"], "full")
        .fillna({"listed": False, "total_encounters": 0, "total_readmissions_30d": 0})
        .select(
            "section",
            "code",
            "listed",
            "description",
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
        )
    )


def a1c_outcomes(fact: DataFrame) -> DataFrame:
    """Compare readmission rates by A1C result and medication change with untested stays in the same category."""
    is_high = F.col("a1c_result") == ">8"
    a1c_group = (
        F.when(F.col("a1c_tested_flag") == 0, "not_tested")
        .when(is_high & (F.col("medication_changed_flag") == 1), "high_changed")
        .when(is_high, "high_unchanged")
        .otherwise("other_result")
    )
    window = Window.partitionBy(CATEGORY_COLUMN)
    return (
        fact.groupBy(CATEGORY_COLUMN, a1c_group.alias("a1c_group"))
        .agg(*rates.outcome_totals())
        .withColumn(
            "rate", rates.safe_divide("total_readmissions_30d", "total_encounters")
        )
        .withColumn("category_encounters", F.sum("total_encounters").over(window))
        .withColumn(
            "untested_rate",
            F.max(F.when(F.col("a1c_group") == "not_tested", F.col("rate"))).over(
                window
            ),
        )
        .select(
            CATEGORY_COLUMN,
            "a1c_group",
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
            rates.percent("total_encounters", "category_encounters").alias(
                "share_of_category_pct"
            ),
            rates.safe_divide("rate", "untested_rate").alias("relative_risk"),
        )
    )


def length_of_stay_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank length-of-stay percentiles and outlier counts per category and age group.

    Outliers are stays above Tukey's upper fence. Length of stay has low cardinality, so percentiles are computed
    from a histogram to avoid sorting individual stays.
    """

    def percentile(rank: int) -> Column:
        return F.min(
            F.when(
                F.col("stays_so_far") * 100 >= F.col("total_encounters") * rank,
                F.col("days"),
            )
        )

    window = Window.partitionBy(CATEGORY_COLUMN, "age_group")
    lower_quartile = percentile(25).over(window)
    upper_quartile = percentile(75).over(window)
    return (
        fact.filter("length_of_stay_days IS NOT NULL")
        .groupBy(
            CATEGORY_COLUMN, "age_group", F.col("length_of_stay_days").alias("days")
        )
        .agg(F.count("*").alias("stays"))
        .withColumn("total_encounters", F.sum("stays").over(window))
        .withColumn("stays_so_far", F.sum("stays").over(window.orderBy("days")))
        .withColumn(
            "fence",
            upper_quartile + 1.5 * (upper_quartile.cast("double") - lower_quartile),
        )
        .groupBy(CATEGORY_COLUMN, "age_group", "total_encounters")
        .agg(
            *(percentile(rank).alias(f"p{rank}") for rank in percentiles),
            F.expr("sum(IF(days > fence, stays, 0))").alias("outlier_encounters"),
        )
    )


def readmission_disparities(fact: DataFrame) -> DataFrame:
    """Compute readmission rates by race, gender and age group.

    Each rate includes a 95% Wilson interval and its ratio to the age group's overall rate.
    """
    lower_bound, upper_bound = rates.wilson_interval(
        "total_readmissions_30d", "total_encounters"
    )
    group_rates = (
        fact.groupBy("race", "gender", "age_group")
        .agg(*rates.outcome_totals())
        .withColumn(
            "readmission_rate",
            rates.safe_divide("total_readmissions_30d", "total_encounters"),
        )
        .withColumns({"rate_low": lower_bound, "rate_high": upper_bound})
    )
    with_baseline = with_group_totals(
        group_rates, ["age_group"], age_group_rate=rates.pooled_rate()
    )
    return with_baseline.withColumn(
        "rate_ratio", rates.safe_divide("readmission_rate", "age_group_rate")
    )
