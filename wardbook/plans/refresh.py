"""Apply the change feed to stored tables incrementally, avoiding a full reload.

The latest message for each encounter deletes all stored rows with that ID and, unless it is a delete, inserts its own
row. Its issue time is recorded, so applying feeds is idempotent and order-independent. Only files containing
a changed encounter or patient are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.models import marts
from wardbook.models.marts import DIM_DIAGNOSIS_CATEGORY, DIM_PATIENT, FCT_ENCOUNTER
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.operators.joins import lookup_join
from wardbook.operators.marks import (
    MATCH_FLAG_COLUMN,
    union_batches,
    flag_matches_in_batches,
    get_matched_rows,
)
from wardbook.operators.ranking import get_latest_range_partitioned
from wardbook.operators.reshape import create_local_table
from wardbook.plans.changes import stage_change
from wardbook.sources.feed import IS_DELETE, MESSAGE_ORDER
from wardbook.sources.schemas import ENCOUNTER_SCHEMA
from wardbook.storage.scratch import SizedDataFrame, stash, materialize_with_size
from wardbook.storage.versions import Version, source_file_part
from wardbook.storage.warehouse import Relation, Warehouse

APPLIED_MESSAGES = Relation(
    "raw",
    "applied_messages",
    "The last issued message of each stay that a feed has changed.",
)
CATEGORY_TOTALS = Relation(
    "staging",
    "category_totals",
    "The totals per diagnosis category of each file of the fact.",
)

_STAY_KEYS = ["encounter_id"]
_PATIENT_KEYS = ["patient_id"]


def merge_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Merge the feed into the raw table, and return the stored rows with their ``origin``.

    The origin is ``kept``, ``updated`` or ``inserted``. It applies to this merge only and is not stored.
    """
    warehouse.require(RAW_ENCOUNTERS)
    upserts_df, changed_ids = _record_latest_messages(warehouse, feed_df)
    change = stage_change(
        warehouse, RAW_ENCOUNTERS, changed_ids, upserts_df.select(*ENCOUNTER_SCHEMA)
    )
    warehouse.publish(RAW_ENCOUNTERS, change.version)

    replaced_ids = materialize_with_size(change.removed.select(*_STAY_KEYS).distinct())
    origin = F.when(F.col(MATCH_FLAG_COLUMN), "updated").otherwise("inserted")
    added_df = (
        union_batches(flag_matches_in_batches(change.added, replaced_ids))
        .withColumn("origin", origin)
        .drop(MATCH_FLAG_COLUMN)
    )
    return change.kept.withColumn("origin", F.lit("kept")).union(added_df)


def refresh_marts(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Refresh the stored marts incrementally, and return the patient dimension with a ``touched`` column.

    Only patients with a removed or added row are re-aggregated, using all their remaining encounters, because
    maxima and latest demographics cannot be updated by subtraction. The fact table is published last, so an
    interrupted run leaves it unchanged and a retry finds the same affected patients.
    """
    warehouse.require(FCT_ENCOUNTER, DIM_PATIENT)
    upserts_df, changed_ids = _record_latest_messages(warehouse, feed_df)
    fact_change = stage_change(
        warehouse, FCT_ENCOUNTER, changed_ids, marts.build_fact_from_raw(upserts_df)
    )

    affected_patient_ids = materialize_with_size(
        fact_change.removed.union(fact_change.added).select(*_PATIENT_KEYS).distinct()
    )
    patient_encounters_df = get_matched_rows(
        flag_matches_in_batches(fact_change.version.rows, affected_patient_ids)
    )
    recomputed_df = marts.dim_patient(patient_encounters_df).repartitionByRange(
        *_PATIENT_KEYS
    )
    patient_change = stage_change(
        warehouse, DIM_PATIENT, affected_patient_ids, recomputed_df
    )
    categories_df = marts.build_category_dimension(
        _refresh_category_totals(warehouse, fact_change.version)
    )

    warehouse.replace(DIM_DIAGNOSIS_CATEGORY, categories_df)
    warehouse.publish(DIM_PATIENT, patient_change.version)
    warehouse.publish(FCT_ENCOUNTER, fact_change.version)
    return patient_change.kept.withColumn("touched", F.lit(False)).union(
        patient_change.added.withColumn("touched", F.lit(True))
    )


def _record_latest_messages(
    warehouse: Warehouse, feed_df: DataFrame
) -> tuple[DataFrame, SizedDataFrame]:
    """Record the latest message per encounter, and return the rows to upsert and all changed IDs, including deletes.

    A message is skipped only if a strictly newer one was already recorded, so a retry after recording it, or the
    job for the other tables, still applies it. The returned rows are range-partitioned by encounter ID.
    """
    messages_df = feed_df.dropna(subset=_STAY_KEYS)
    latest_df = get_latest_range_partitioned(messages_df, _STAY_KEYS, MESSAGE_ORDER)
    if warehouse.exists(APPLIED_MESSAGES):
        applied_df = lookup_join(
            warehouse.read(APPLIED_MESSAGES),
            messages_df.select(*_STAY_KEYS).distinct(),
            _STAY_KEYS,
            "left_semi",
        )
        order_key = F.struct(*MESSAGE_ORDER)
        applied_order_key = F.col("earlier")
        latest_df = lookup_join(
            latest_df,
            applied_df.select(*_STAY_KEYS, order_key.alias("earlier")),
            _STAY_KEYS,
        )
        latest_df = stash(
            latest_df.filter(
                applied_order_key.isNull() | (order_key >= applied_order_key)
            )
        )
        changed_ids = materialize_with_size(latest_df.select(*_STAY_KEYS))
        # Restore range partitioning, since a large lookup join hash-partitions the rows.
        latest_df = latest_df.repartitionByRange(*_STAY_KEYS)
        change = stage_change(
            warehouse,
            APPLIED_MESSAGES,
            changed_ids,
            latest_df.select(*_STAY_KEYS, *MESSAGE_ORDER),
        )
        warehouse.publish(APPLIED_MESSAGES, change.version)
    else:
        applied_df = warehouse.replace(
            APPLIED_MESSAGES, latest_df.select(*_STAY_KEYS, *MESSAGE_ORDER)
        )
        changed_ids = materialize_with_size(applied_df.select(*_STAY_KEYS))
    return latest_df.filter(f"NOT {IS_DELETE}"), changed_ids


def _refresh_category_totals(warehouse: Warehouse, fact_version: Version) -> DataFrame:
    """Return fact totals per category. Files are immutable, so each is aggregated once and its totals are cached."""
    fact_files = fact_version.file_parts()
    cached_totals_df = create_local_table(warehouse.spark, [], "part string")
    if warehouse.exists(CATEGORY_TOTALS):
        active_files_df = create_local_table(
            warehouse.spark, zip(fact_files), "part string"
        )
        cached_totals_df = warehouse.read(CATEGORY_TOTALS).join(
            active_files_df, "part", "left_semi"
        )

    new_files = fact_files - {
        row.part for row in cached_totals_df.select("part").distinct().collect()
    }
    new_rows_df = warehouse.folder(FCT_ENCOUNTER).read_parts(
        new_files, fact_version.rows.schema
    )
    combined_totals_df = marts.category_totals(
        new_rows_df, source_file_part().alias("part")
    ).unionByName(cached_totals_df, allowMissingColumns=True)
    file_totals_df = warehouse.replace(CATEGORY_TOTALS, combined_totals_df).drop("part")
    category_column, *total_columns = file_totals_df.columns
    return file_totals_df.groupBy(category_column).agg(
        *rates.sum_columns(*total_columns)
    )
