"""The change feed through which hospitals insert, update and delete stays.

Each message is a full snapshot of one stay. Messages can be duplicated or arrive out of order, so they are
always ordered by send time, never by arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardbook.functions import clock, sql
from wardbook.operators.ranking import get_latest_per_key

MESSAGE_ORDER = ("sent_at", "message_id")
IS_DELETE = "(change_type <=> 'delete')"

# Sort key for a patient's events. Admissions sort first on timestamp ties, so a zero gap is not a readmission.
EVENT_ORDER = ("at", "is_discharge", "encounter_id")


def get_latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each stay, including deletes. Messages with a null ``encounter_id`` are dropped."""
    return get_latest_per_key(
        feed_df.filter("encounter_id IS NOT NULL"), ["encounter_id"], MESSAGE_ORDER
    )


def get_upsert_messages(feed_df: DataFrame) -> DataFrame:
    """Return all non-delete messages that have an ``encounter_id``, including superseded ones."""
    return feed_df.filter(f"encounter_id IS NOT NULL AND NOT {IS_DELETE}")


def get_current_stays(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each stay, excluding stays whose latest message is a delete."""
    return get_latest_messages(feed_df).filter(f"NOT {IS_DELETE}")


def extract_stay_events(stays_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot stays that have a ``patient_id`` into one row per non-null admission or discharge timestamp.

    ``is_discharge`` is 0 or 1, and ``at`` is ``happened_at`` in epoch microseconds.
    """
    unpivot_expr = sql.stack(
        {0: "admitted_at", 1: "discharged_at"}, "is_discharge", "happened_at"
    )
    return (
        stays_df.selectExpr("patient_id", "encounter_id", *keep, unpivot_expr)
        .filter("patient_id IS NOT NULL AND happened_at IS NOT NULL")
        .withColumn("at", clock.to_epoch_micros("happened_at"))
    )
