"""Patient-level reports and summaries of the distribution of stays across patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import rates, sql
from wardbook.operators.ranking import with_global_row_number, get_top_n_per_key

_HAS_PATIENT_ID = "patient_id IS NOT NULL"
_MODAL_ATTRIBUTES = ("race", "gender", "age_bracket")


def summarize_segments(patients: DataFrame) -> DataFrame:
    """Aggregate patients, stays and readmissions by volume segment and age group.

    Rates are pooled over stays rather than averaged over patients.
    """
    return (
        patients.filter(_HAS_PATIENT_ID)
        .groupBy("patient_encounter_segment", "age_group")
        .agg(
            *_patient_totals(), F.sum("ever_high_utilizer_flag").alias("high_utilizers")
        )
        .withColumn(
            "all_readmissions",
            F.sum("total_readmissions_30d").over(Window.partitionBy()),
        )
        .select(
            "patient_encounter_segment",
            "age_group",
            "total_patients",
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
            rates.percent("high_utilizers", "total_patients").alias(
                "ever_high_utilizer_pct"
            ),
            rates.percent("total_readmissions_30d", "all_readmissions").alias(
                "share_of_readmissions_pct"
            ),
        )
    )


def most_readmitted(patients: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each age group's top patients by readmission count, breaking ties by most stays, then lowest ID."""
    order_by = [
        F.desc("total_readmissions_30d"),
        F.desc("total_encounters"),
        F.asc("patient_id"),
    ]
    readmitted = patients.filter(_HAS_PATIENT_ID).filter("total_readmissions_30d > 0")
    return get_top_n_per_key(
        readmitted, ["age_group"], order_by, top_n, "patient_rank"
    ).select(
        "age_group",
        "patient_rank",
        "patient_id",
        "total_readmissions_30d",
        "total_encounters",
        "readmission_rate_30d_pct",
        "patient_encounter_segment",
    )


def utilization_concentration(patients: DataFrame) -> DataFrame:
    """Rank patients by descending stay count and compute cumulative shares by percentile."""
    volumes = patients.filter(_HAS_PATIENT_ID).select(
        "patient_id", *rates.OUTCOME_TOTALS
    )
    ranked = with_global_row_number(
        volumes, [F.desc("total_encounters"), F.asc("patient_id")], "place"
    )
    percentile = F.expr(f"CAST(1 + 100 * (place - 1) DIV {ranked.count()}L AS INT)")
    percentile_totals = ranked.groupBy(percentile.alias("patient_percentile")).agg(
        *_patient_totals()
    )
    return percentile_totals.select("*", *rates.cumulative_shares("patient_percentile"))


def modal_demographics(fact: DataFrame) -> DataFrame:
    """Return each patient's most frequent race, gender and age bracket, first and last stay, and a conflict flag.

    Ties are broken by the most recent stay, then by the lexicographically smallest value.
    """

    def has_value_for(attribute: str) -> Column:
        return (F.col("attribute") == _MODAL_ATTRIBUTES.index(attribute)) & F.col(
            "value"
        ).isNotNull()

    def compute_mode(attribute: str) -> Column:
        # Bitwise NOT reverses the ID sort order like negation, but cannot overflow.
        sort_key = F.struct(-F.col("stays"), F.bitwise_not("last_id"), "value")
        return F.min(F.when(has_value_for(attribute), sort_key))["value"]

    unpivot_expr = sql.stack(dict(enumerate(_MODAL_ATTRIBUTES)), "attribute", "value")
    return (
        fact.filter(_HAS_PATIENT_ID)
        .selectExpr("patient_id", "encounter_id", unpivot_expr)
        .groupBy("patient_id", "attribute", "value")
        .agg(
            F.count("*").alias("stays"),
            F.min("encounter_id").alias("first_id"),
            F.max("encounter_id").alias("last_id"),
        )
        .groupBy("patient_id")
        .agg(
            F.min("first_id").alias("first_encounter_id"),
            F.max("last_id").alias("last_encounter_id"),
            *(
                compute_mode(attribute).alias(f"modal_{attribute}")
                for attribute in _MODAL_ATTRIBUTES
            ),
            F.count_if(has_value_for("race")).cast("int").alias("distinct_races"),
            F.count_if(has_value_for("gender")).cast("int").alias("distinct_genders"),
        )
        .withColumn(
            "conflict_flag",
            F.expr(sql.flag("distinct_races > 1 OR distinct_genders > 1")),
        )
    )


def _patient_totals() -> list[Column]:
    return [
        F.count("*").alias("total_patients"),
        *rates.sum_columns(*rates.OUTCOME_TOTALS),
    ]
