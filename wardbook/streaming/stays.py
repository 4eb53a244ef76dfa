"""Incrementally maintain the encounter fact table and its aggregates, retracting updated and deleted rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import rates, sql
from wardbook.models import marts
from wardbook.operators.reshape import create_local_table, union_all
from wardbook.sources import schemas
from wardbook.sources.feed import IS_DELETE, MESSAGE_ORDER, get_latest_messages
from wardbook.storage.scratch import stash
from wardbook.storage.versions import VersionedFolder
from wardbook.streaming.job import ForeachBatchJob
from wardbook.streaming.keyed import KeyedTable

_STAY_KEY = ["encounter_id"]
_PATIENT_KEY = ["patient_id"]
_CATEGORY_METRIC_COLUMNS = (
    "category_name",
    *rates.OUTCOME_TOTALS,
    "readmission_rate_30d_pct",
    "avg_length_of_stay_days",
)


class StayChanges(NamedTuple):
    """A batch's change set: the new versions of stays, and the previous versions it replaced or deleted."""

    added: DataFrame
    removed: DataFrame

    def signed(self) -> DataFrame:
        """Union the added and removed rows, with a ``sign`` column of 1 and -1 respectively."""
        return self.added.withColumn("sign", F.lit(1)).unionByName(
            self.removed.withColumn("sign", F.lit(-1))
        )


class StayStateJob(ForeachBatchJob):
    """A job whose state is each stay's latest issued message, projected to the given fact and envelope ``columns``.

    Deletes are kept as tombstones so that an older, late-arriving message cannot restore the stay.
    """

    columns: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.stays = KeyedTable(spark, f"{self.folder}/stays", _STAY_KEY, MESSAGE_ORDER)

    def transform(self, source_df: DataFrame) -> DataFrame:
        messages_df = marts.build_fact_from_raw(
            source_df, keep=[*MESSAGE_ORDER, "change_type", "hospital_id"]
        )
        state_cols = dict.fromkeys([*_STAY_KEY, *self.columns, *MESSAGE_ORDER])
        return messages_df.selectExpr(*state_cols, f"{IS_DELETE} AS withdrawn")

    def no_stays(self) -> DataFrame:
        return self.transform(
            create_local_table(
                self.spark, [], schemas.to_ddl(schemas.TABLE_SCHEMAS["encounter_feed"])
            )
        )

    def remember(self, messages_df: DataFrame, batch_id: int) -> StayChanges:
        """Upsert each stay's latest message if it is newer than the stored state, and return the change set."""
        latest_df = get_latest_messages(messages_df)
        if self.stays.is_empty(before=batch_id):
            upserted_df = self.stays.upsert(latest_df, batch_id)
            return StayChanges(
                added=upserted_df.filter("NOT withdrawn"), removed=upserted_df.limit(0)
            )

        latest_df = stash(latest_df)
        existing_df = stash(
            self.stays.find(latest_df.select(*_STAY_KEY), before=batch_id)
        )
        order_key = F.struct(*MESSAGE_ORDER)
        existing_order_key = F.col("known_issued")
        updates_df = (
            latest_df.join(
                existing_df.select(*_STAY_KEY, order_key.alias("known_issued")),
                _STAY_KEY,
                "left",
            )
            .filter(existing_order_key.isNull() | (order_key > existing_order_key))
            .drop("known_issued")
        )
        upserted_df = self.stays.upsert(updates_df, batch_id)
        replaced_df = existing_df.join(upserted_df, _STAY_KEY, "left_semi")
        return StayChanges(
            added=upserted_df.filter("NOT withdrawn"),
            removed=replaced_df.filter("NOT withdrawn"),
        )


class FactUpsert(StayStateJob):
    """Maintains the encounter fact table: one row per current stay, with its source message and hospital IDs.

    Batches are written without a state lookup. Each stay's latest issued message is resolved at read time.
    """

    columns = (*marts.FACT_COLUMNS, "message_id", "hospital_id")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.stays.upsert(get_latest_messages(batch_df), batch_id, for_lookups=False)

    def stored_result(self) -> DataFrame:
        return self.stays.read().filter("NOT withdrawn").select(*self.columns)

    def starting_result(self) -> DataFrame:
        return self.no_stays().select(*self.columns)


class CategoryRates(StayStateJob):
    """Maintains metrics for the nine diagnosis categories by adding each batch's deltas to the previous totals."""

    columns = (marts.CATEGORY_COLUMN, marts.OUTCOME_COLUMN, "length_of_stay_days")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.figures = VersionedFolder(spark, f"{self.folder}/figures")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        added_df, removed_df = map(
            marts.category_totals, self.remember(batch_df, batch_id)
        )
        key_col, *count_cols = added_df.columns
        dfs = [
            added_df,
            removed_df.select(
                key_col, *((-F.col(name)).alias(name) for name in count_cols)
            ),
        ]
        previous_version = self.figures.latest(before=batch_id)
        if previous_version:
            dfs.append(previous_version.rows.select(key_col, *count_cols))
        totals_df = union_all(dfs).groupBy(key_col).agg(*rates.sum_columns(*count_cols))
        self.figures.put(
            marts.build_category_dimension(
                totals_df, keep=["bed_days", "timed_encounters"]
            ),
            batch_id,
        )

    def stored_result(self) -> DataFrame:
        return self.figures.current().select(*_CATEGORY_METRIC_COLUMNS)

    def starting_result(self) -> DataFrame:
        return marts.dim_diagnosis_category(self.no_stays()).select(
            *_CATEGORY_METRIC_COLUMNS
        )


class PatientTotals(StayStateJob):
    """Maintains each patient's lifetime totals and volume segment.

    Counts are updated incrementally, so the cost does not grow with a patient's number of stays. Encounter IDs
    are re-read only for patients whose latest stay was removed.
    """

    columns = ("patient_id", marts.OUTCOME_COLUMN, "high_utilizer_flag")
    result_columns = (
        "patient_id bigint, total_encounters bigint, total_readmissions_30d bigint,"
        " readmission_rate_30d_pct decimal(12, 2), ever_high_utilizer_flag int, patient_encounter_segment string,"
        " last_encounter_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.patients = KeyedTable(spark, f"{self.folder}/patients", _PATIENT_KEY)
        self.stay_ids = KeyedTable(
            spark, f"{self.folder}/stay_ids", [*_PATIENT_KEY, *_STAY_KEY]
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = (
            self.remember(batch_df, batch_id).signed().filter("patient_id IS NOT NULL")
        )
        sign = F.col("sign")
        self.stay_ids.upsert(
            changes_df.groupBy(*self.stay_ids.key).agg(
                (F.max(sign) > 0).alias("is_theirs")
            ),
            batch_id,
        )
        totals_df = changes_df.groupBy(*_PATIENT_KEY).agg(
            F.sum(sign).alias("total_encounters"),
            F.sum(sign * F.col(marts.OUTCOME_COLUMN)).alias("total_readmissions_30d"),
            F.sum(sign * F.col("high_utilizer_flag")).alias("high_utilizer_stays"),
            F.max(F.when(sign > 0, F.col("encounter_id"))).alias("last_encounter_id"),
            F.max(F.when(sign < 0, F.col("encounter_id"))).alias("last_removed_id"),
        )
        if not self.patients.is_empty(before=batch_id):
            totals_df = self._find_lost_latest(
                self._add_to_stored(stash(totals_df), batch_id), batch_id
            )
        patients_df = totals_df.select(
            *_PATIENT_KEY,
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
            F.expr(sql.flag("high_utilizer_stays > 0")).alias(
                "ever_high_utilizer_flag"
            ),
            marts.assign_volume_segment("total_encounters").alias(
                "patient_encounter_segment"
            ),
            "last_encounter_id",
            "high_utilizer_stays",
        )
        self.patients.upsert(patients_df, batch_id)

    def stored_result(self) -> DataFrame:
        return (
            self.patients.read()
            .filter("total_encounters > 0")
            .drop("high_utilizer_stays")
        )

    def _add_to_stored(self, deltas_df: DataFrame, batch_id: int) -> DataFrame:
        """Add deltas to the stored totals, nulling ``last_encounter_id`` if that stay was removed and no later one added."""
        existing_df = self.patients.find(
            deltas_df.select(*_PATIENT_KEY), before=batch_id
        )
        previous_last_id = F.col("old.last_encounter_id")
        last_added_id = F.col("last_encounter_id")
        last_id = (
            F.when(last_added_id >= previous_last_id, last_added_id)
            .when(F.col("last_removed_id") == previous_last_id, None)
            .otherwise(F.coalesce(previous_last_id, last_added_id))
        )
        count_exprs = (
            (F.col(name) + F.coalesce(F.col("old")[name], F.lit(0))).alias(name)
            for name in (*rates.OUTCOME_TOTALS, "high_utilizer_stays")
        )
        joined_df = deltas_df.join(
            existing_df.select(*_PATIENT_KEY, F.struct("*").alias("old")),
            _PATIENT_KEY,
            "left",
        )
        return stash(
            joined_df.select(
                *_PATIENT_KEY, *count_exprs, last_id.alias("last_encounter_id")
            )
        )

    def _find_lost_latest(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        """Recompute null ``last_encounter_id`` values from each patient's remaining stays."""
        missing_last_id_df = totals_df.filter(
            "last_encounter_id IS NULL AND total_encounters > 0"
        ).select(*_PATIENT_KEY)
        if missing_last_id_df.isEmpty():
            return totals_df

        remaining_stays_df = self.stay_ids.find(
            missing_last_id_df, before=batch_id + 1
        ).filter("is_theirs")
        last_ids_df = remaining_stays_df.groupBy(*_PATIENT_KEY).agg(
            F.max("encounter_id").alias("found_id")
        )
        last_id = F.coalesce("last_encounter_id", "found_id")
        return totals_df.join(last_ids_df, _PATIENT_KEY, "left").withColumn(
            "last_encounter_id", last_id
        )
