"""Deduplicated stays and per-patient timelines, used by histories, cohorts and risk models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.fingerprint import FINGERPRINT_COLUMNS, fingerprint
from wardbook.models.marts import build_fact_from_raw
from wardbook.operators.timelines import Timelines
from wardbook.sources.feed import EVENT_ORDER, get_current_stays, extract_stay_events
from wardbook.sources.schemas import ENCOUNTER_SCHEMA


def deduplicate_stays(
    raw: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one fact row per encounter id whose raw rows are identical and have a patient id.

    Exact duplicates are collapsed. Ids with conflicting rows are dropped, because the correct row cannot be determined.
    ``extra_columns`` adds columns computed from the raw row. Deduplication takes one aggregation, which shuffles only
    a fingerprint and the columns used downstream.
    """
    added_columns = {**fingerprint(list(ENCOUNTER_SCHEMA)), **(extra_columns or {})}
    fact = build_fact_from_raw(raw.withColumns(added_columns), keep=list(added_columns))
    value_columns = [
        name
        for name in fact.columns
        if name not in ("encounter_id", *FINGERPRINT_COLUMNS)
    ]
    hashes_match = " AND ".join(
        f"min({column}) = max({column})" for column in FINGERPRINT_COLUMNS
    )
    return (
        fact.groupBy("encounter_id")
        .agg(
            F.expr(hashes_match).alias("rows_agree"),
            *(F.expr(f"first({name}) AS {name}") for name in value_columns),
        )
        .filter("rows_agree AND patient_id IS NOT NULL")
        .drop("rows_agree")
    )


def build_patient_timelines(
    raw: DataFrame, *columns: str, **extra_columns: Column
) -> Timelines:
    """Order each patient's deduplicated stays by ``encounter_id``, with the fact ``columns`` and ``extra_columns``."""
    stays = deduplicate_stays(raw, extra_columns).select(
        "patient_id", "encounter_id", *columns, *extra_columns
    )
    patient_ids = raw.filter("patient_nbr IS NOT NULL").selectExpr(
        "patient_nbr AS patient_id"
    )
    return Timelines.of(stays, "patient_id", ["encounter_id"], patient_ids)


def get_dated_stays(feed: DataFrame) -> DataFrame:
    """Return fact rows, with hospital and timestamps, for current stays with a patient id and a valid time range."""
    stays = build_fact_from_raw(
        get_current_stays(feed), keep=["hospital_id", "admitted_at", "discharged_at"]
    )
    return stays.filter("patient_id IS NOT NULL AND admitted_at <= discharged_at")


def build_event_timelines(
    stays: DataFrame, feed: DataFrame, *columns: str
) -> Timelines:
    """Order each patient's admissions and discharges by time. ``stays`` is :func:`get_dated_stays` of ``feed``."""
    events = extract_stay_events(stays, keep=columns).drop("happened_at")
    return Timelines.of(
        events,
        "patient_id",
        EVENT_ORDER,
        feed.selectExpr("patient_nbr AS patient_id").dropna(),
    )
