"""Readmission costs and their attribution to index discharges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import READMISSION_WINDOW
from wardbook.models.marts import CATEGORY_COLUMN
from wardbook.models.stays import get_dated_stays, build_event_timelines
from wardbook.operators.timelines import last_before

_GROUP = ("hospital_id", CATEGORY_COLUMN)


def sum_payments_per_stay(ledger: DataFrame) -> DataFrame:
    """Return the total ``cents`` paid per stay, deduplicating ledger entries and clamping negative totals to 0."""
    payments = (
        ledger.select("payment_id", "encounter_id", "amount_cents").dropna().distinct()
    )
    total = F.sum(F.col("amount_cents").cast("decimal(28, 0)"))
    return payments.groupBy("encounter_id").agg(
        F.greatest(total, F.lit(0)).cast("bigint").alias("cents")
    )


def readmission_costs(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate counts and payments for stays and their readmissions by hospital and diagnosis category.

    A stay that begins within 30 days of a discharge is attributed once, to the patient's latest such discharge.
    ``elsewhere_cents`` is the readmission cost paid to other hospitals. The discharge is found by scanning the
    patient's timeline, which avoids a self-join on stays.
    """
    stays = get_dated_stays(feed).join(
        sum_payments_per_stay(ledger), "encounter_id", "left"
    )
    discharge = F.when(F.col("is_discharge") == 1, F.struct("at", *_GROUP))
    events = (
        build_event_timelines(stays, feed, *_GROUP, "cents")
        .scan(earlier=last_before(discharge))
        .rows
    )

    # Attribute discharges to their own stay's group, and readmissions to the preceding discharge's group.
    is_discharge = F.col("is_discharge") == 1
    is_admission = F.col("is_discharge") == 0
    group_keys = (
        F.when(is_discharge, F.col(name)).otherwise(F.col("earlier")[name]).alias(name)
        for name in _GROUP
    )
    is_other_hospital = is_admission & (
        F.col("hospital_id") != F.col("earlier.hospital_id")
    )

    def sum_cents_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cents"))), F.lit(0))

    return (
        events.filter(
            is_discharge | (F.col("at") - F.col("earlier.at") <= READMISSION_WINDOW)
        )
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_discharge).alias("total_encounters"),
            sum_cents_if(is_discharge).alias("payments_cents"),
            F.count_if(is_admission).alias("readmissions"),
            sum_cents_if(is_admission).alias("readmission_cents"),
            sum_cents_if(is_other_hospital).alias("elsewhere_cents"),
        )
    )
