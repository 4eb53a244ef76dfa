"""Reports based on message feed timestamps: intervals between stays and restatements from late-arriving data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import clock, rates, sql
from wardbook.models.marts import CATEGORY_COLUMN, OUTCOME_COLUMN
from wardbook.models.staging import RAW_OUTCOME
from wardbook.models.stays import get_dated_stays, build_event_timelines
from wardbook.operators.ranking import get_latest_per_key
from wardbook.operators.timelines import first_after
from wardbook.sources.code_lists import FINAL_DISPOSITIONS
from wardbook.sources.feed import IS_DELETE, MESSAGE_ORDER


def dated_readmissions(feed: DataFrame) -> DataFrame:
    """Match each discharge to the patient's next admission at any hospital, alongside the reported outcome."""
    readmitted_flag = sql.flag(f"next.at - at <= {clock.READMISSION_WINDOW}")
    return _discharges_with_next_admission(feed, OUTCOME_COLUMN).selectExpr(
        "encounter_id",
        "patient_id",
        "next.encounter_id AS next_encounter_id",
        f"(next.at - at) DIV {clock.HOUR} AS hours_to_next",
        f"{readmitted_flag} AS returned_30d_flag",
        f"{OUTCOME_COLUMN} AS reported_30d_flag",
    )


def time_to_readmission(feed: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the cumulative share readmitted, by category and whole days since discharge.

    Follow-up ends at ``as_of``, which defaults to the latest admission among current stays with valid timestamps.
    Observations are right-censored at that time, and later admissions and discharges are ignored. Stays that ended
    in death or end-of-life care are excluded.
    """
    cutoff_micros = clock.datetime_to_epoch_micros(
        as_of
        or get_dated_stays(feed).agg(F.max("admitted_at")).first()[0]
        or datetime.min
    )
    follow_up_days = F.expr(
        f"(coalesce(next.at, {cutoff_micros}L) - at) DIV {clock.DAY}"
    )
    cumulative_window = Window.partitionBy(CATEGORY_COLUMN).orderBy(
        "days_since_discharge"
    )
    at_risk_window = Window.partitionBy(CATEGORY_COLUMN).orderBy(
        F.desc("days_since_discharge")
    )
    return (
        _discharges_with_next_admission(
            feed, CATEGORY_COLUMN, "discharge_disposition_id"
        )
        .filter(
            f"at <= {cutoff_micros}L AND NOT {sql.is_in_null_safe('discharge_disposition_id', FINAL_DISPOSITIONS)}"
        )
        .withColumn("next", F.when(F.col("next.at") <= cutoff_micros, F.col("next")))
        .groupBy(CATEGORY_COLUMN, follow_up_days.alias("days_since_discharge"))
        .agg(
            F.count("next").alias("readmitted"),
            F.count_if(F.col("next").isNull()).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("readmitted") + F.col("censored")).over(at_risk_window),
        )
        .withColumn(
            "share_readmitted",
            1
            - F.product(1 - rates.safe_divide("readmitted", "at_risk")).over(
                cumulative_window
            ),
        )
    )


def restated_counts(feed: DataFrame, closes_after_months: int = 2) -> DataFrame:
    """Return each discharge month's counts as first reported and as restated after all later messages.

    The first report includes messages sent before the start of the month ``closes_after_months`` later.
    Cutoffs fall on month boundaries, so only a stay's latest message in each month matters. Messages are therefore
    deduplicated to at most one row per stay and calendar month.
    """
    messages_df = feed.filter("encounter_id IS NOT NULL").select(
        "encounter_id",
        *MESSAGE_ORDER,
        clock.month_start("sent_at").alias("sent_month"),
        F.when(~F.expr(IS_DELETE), clock.month_start("discharged_at")).alias(
            "discharge_month"
        ),
        F.expr(RAW_OUTCOME).alias(OUTCOME_COLUMN),
    )
    next_sent_month = F.lead("sent_month").over(
        Window.partitionBy("encounter_id").orderBy("sent_month")
    )
    report_cutoff = F.add_months("discharge_month", closes_after_months)
    is_final = F.col("replaced_in").isNull()
    in_first_report = (F.col("sent_month") < report_cutoff) & (
        is_final | (F.col("replaced_in") >= report_cutoff)
    )
    is_readmitted = F.col(OUTCOME_COLUMN) == 1
    return (
        get_latest_per_key(messages_df, ["encounter_id", "sent_month"], MESSAGE_ORDER)
        .withColumn("replaced_in", next_sent_month)
        .filter("discharge_month IS NOT NULL")
        .groupBy("discharge_month")
        .agg(
            F.count_if(in_first_report).alias("first_encounters"),
            F.count_if(in_first_report & is_readmitted).alias("first_readmissions"),
            F.count_if(is_final).alias("final_encounters"),
            F.count_if(is_final & is_readmitted).alias("final_readmissions"),
        )
        .filter("first_encounters > 0 OR final_encounters > 0")
    )


def _discharges_with_next_admission(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the discharge, fact ``columns`` and ``next`` admission of each current stay with valid timestamps.

    This is an as-of join that avoids generating row pairs: admissions and discharges form one timeline per patient,
    and each discharge matches the first admission after it. Overlapping stays were admitted earlier and are skipped.
    """
    admission = F.when(F.col("is_discharge") == 0, F.struct("encounter_id", "at"))
    timelines = build_event_timelines(get_dated_stays(feed), feed, *columns)
    return timelines.scan(next=first_after(admission)).rows.filter("is_discharge = 1")
