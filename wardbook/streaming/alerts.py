"""Emit one alert per admission within 30 days of the patient's prior discharge, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.clock import READMISSION_WINDOW
from wardbook.operators.timelines import Timelines, last_before
from wardbook.sources.feed import EVENT_ORDER, get_upsert_messages, extract_stay_events
from wardbook.storage.scratch import stash
from wardbook.streaming.job import ForeachBatchJob
from wardbook.streaming.keyed import KeyedTable

_ALERT_KEY = ["patient_id", "encounter_id"]


def find_readmissions(events_df: DataFrame) -> DataFrame:
    """Return the stays that began within 30 days after the patient's discharge from another stay.

    Expects deduplicated, materialized events. Only the latest discharge from another stay matters, so no self-join
    is needed: use the last discharge before the admission, skipping any consecutive discharges of the same stay.
    """
    is_discharge = F.col("is_discharge") == 1
    follows_other_stay = F.col("last_discharge.encounter_id") != F.col("encounter_id")
    other_discharge_at = F.when(follows_other_stay, F.col("last_discharge.at"))
    return (
        Timelines.of(events_df, "patient_id", EVENT_ORDER)
        .scan(
            last_discharge=last_before(
                F.when(is_discharge, F.struct("encounter_id", "at"))
            )
        )
        .scan(before_own_run=last_before(F.when(is_discharge, other_discharge_at)))
        .rows.filter(~is_discharge)
        .filter(
            F.col("at") - F.coalesce(other_discharge_at, "before_own_run")
            <= READMISSION_WINDOW
        )
        .groupBy(*_ALERT_KEY)
        .agg(F.min("happened_at").alias("admitted_at"))
    )


class ReadmissionAlerts(ForeachBatchJob):
    """Maintains one alert per readmission, with its earliest qualifying admission time. Alerts are never retracted.

    Events are keyed by 30-day period and patient, so a batch reads only its own and the adjacent periods.
    """

    result_columns = "patient_id bigint, encounter_id bigint, admitted_at timestamp_ntz"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = KeyedTable(
            spark, f"{self.folder}/events", ["period", "patient_id", *EVENT_ORDER]
        )
        self.alerts = KeyedTable(
            spark, f"{self.folder}/alerts", ["encounter_id", "patient_id"]
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        period = F.expr(
            f"(at - pmod(at, {READMISSION_WINDOW})) DIV {READMISSION_WINDOW}"
        )
        return extract_stay_events(
            get_upsert_messages(source_df).withColumnRenamed(
                "patient_nbr", "patient_id"
            )
        ).withColumn("period", period)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = self.events.upsert(batch_df.distinct(), batch_id)
        if self.alerts.is_empty(before=batch_id):
            self.alerts.upsert(find_readmissions(events_df), batch_id)
            return
        lookup_keys_df = events_df.selectExpr(
            "patient_id", "explode(sequence(period - 1, period + 1)) AS period"
        ).distinct()
        alerts_df = stash(
            find_readmissions(
                stash(self.events.find(lookup_keys_df, before=batch_id + 1))
            )
        )
        existing_df = self.alerts.find(
            alerts_df.select(*_ALERT_KEY), before=batch_id
        ).withColumnRenamed("admitted_at", "known_at")
        updates_df = alerts_df.join(existing_df, _ALERT_KEY, "left").filter(
            "known_at IS NULL OR admitted_at < known_at"
        )
        self.alerts.upsert(updates_df.drop("known_at"), batch_id)

    def stored_result(self) -> DataFrame:
        return self.alerts.read()
