"""Feed metrics and logs that never retract results or double-count redelivered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import clock, medications, rates, sql
from wardbook.models.staging import RAW_OUTCOME
from wardbook.sources.feed import IS_DELETE, get_upsert_messages
from wardbook.sources.schemas import OUTCOMES
from wardbook.storage.versions import VersionedFolder
from wardbook.streaming.job import AppendStreamJob, ForeachBatchJob
from wardbook.streaming.keyed import KeyedTable
from wardbook.streaming.redeliveries import deduplicate_stream

# The SQL condition for each daily metric, counted over deduplicated messages.
MESSAGE_COUNT_CONDITIONS = {
    "messages": "true",
    "deletes": IS_DELETE,
    "missing_encounter_id": "encounter_id IS NULL",
    "missing_patient": f"NOT {IS_DELETE} AND patient_nbr IS NULL",
    "bad_outcome": f"NOT {IS_DELETE} AND NOT {sql.is_in_null_safe('readmitted', OUTCOMES)}",
    "late_reports": f"NOT {IS_DELETE} AND sent_at - discharged_at > INTERVAL 720 HOURS",
}

WEEKS_PER_PERIOD = 4


class FeedQuality(ForeachBatchJob):
    """Counts deliveries, distinct messages, source test failures and late reports by send date."""

    output_mode = "complete"
    result_columns = ", ".join(
        [
            "sent_day date",
            *(f"{name} bigint" for name in ("deliveries", *MESSAGE_COUNT_CONDITIONS)),
        ]
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = VersionedFolder(spark, f"{self.folder}/days")

    def transform(self, source_df: DataFrame) -> DataFrame:
        day_expr = "CAST(sent_at AS DATE) AS sent_day"
        deliveries_df = source_df.selectExpr(day_expr, "true AS deliveries")
        flagged_df = source_df.selectExpr(
            "message_id",
            day_expr,
            *(
                f"{condition} AS {name}"
                for name, condition in MESSAGE_COUNT_CONDITIONS.items()
            ),
        )
        messages_df = deduplicate_stream(flagged_df, ["message_id"]).drop("message_id")
        return (
            deliveries_df.unionByName(messages_df, allowMissingColumns=True)
            .groupBy("sent_day")
            .agg(
                *(
                    F.count_if(name).alias(name)
                    for name in ("deliveries", *MESSAGE_COUNT_CONDITIONS)
                )
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.put(batch_df, batch_id)

    def stored_result(self) -> DataFrame:
        return self.days.current()


class HospitalWindows(ForeachBatchJob):
    """Counts distinct discharged and readmitted stays per hospital in four-week sliding windows starting each Monday.

    State tracks reported discharges only at week granularity. Each batch looks up the weeks already stored for its
    stays and adds a stay only to the windows that have not counted it yet.
    """

    result_columns = "hospital_id bigint, period_start date, reported_encounters bigint, reported_readmissions bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weeks = KeyedTable(
            spark,
            f"{self.folder}/weeks",
            ["encounter_id", "hospital_id", "week", "readmitted"],
        )
        self.periods = VersionedFolder(spark, f"{self.folder}/periods")

    def transform(self, source_df: DataFrame) -> DataFrame:
        derived_cols = {
            "week": clock.week_start("discharged_at"),
            "readmitted": F.expr(RAW_OUTCOME),
        }
        return (
            get_upsert_messages(source_df)
            .withColumns(derived_cols)
            .select(*self.weeks.key)
            .dropna()
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks_df = self.weeks.upsert(batch_df.distinct(), batch_id).withColumn(
            "counted", F.lit(0)
        )
        previous_version = self.periods.latest(before=batch_id)
        if previous_version:
            existing_df = self.weeks.find(
                weeks_df.select("encounter_id", "hospital_id").distinct(),
                before=batch_id,
            )
            weeks_df = weeks_df.unionByName(existing_df.withColumn("counted", F.lit(1)))

        period_starts = F.array(
            *(
                F.date_sub("week", 7 * week_offset)
                for week_offset in range(WEEKS_PER_PERIOD)
            )
        )
        counts_df = (
            weeks_df.withColumn("period_start", F.explode(period_starts))
            .groupBy("hospital_id", "period_start", "encounter_id")
            .agg(
                F.expr("1 - max(counted) AS reported_encounters"),
                F.expr(
                    "max(readmitted) - max(readmitted * counted) AS reported_readmissions"
                ),
            )
            .drop("encounter_id")
        )
        if previous_version:
            counts_df = counts_df.unionByName(previous_version.rows)
        self.periods.put(
            counts_df.groupBy("hospital_id", "period_start").agg(
                *rates.sum_columns(*counts_df.columns[2:])
            ),
            batch_id,
        )

    def stored_result(self) -> DataFrame:
        return self.periods.current()


class DoseChanges(AppendStreamJob):
    """Logs each reported dose increase or decrease exactly once, for pharmacy follow-up."""

    columns = (
        "message_id bigint, medication_name string, encounter_id bigint, patient_id bigint, sent_at timestamp_ntz,"
        " dose_direction int"
    )

    def transform(self, source_df: DataFrame) -> DataFrame:
        messages_df = get_upsert_messages(source_df).selectExpr(
            "message_id",
            "encounter_id",
            "patient_nbr AS patient_id",
            "sent_at",
            f"{medications.drug_bitmask(medications.is_raised)} AS raised",
            f"{medications.drug_bitmask(medications.is_lowered)} AS lowered",
        )
        return (
            deduplicate_stream(
                messages_df.filter("raised + lowered > 0"), ["message_id"]
            )
            .selectExpr("*", medications.explode_drugs())
            .withColumn(
                "dose_direction",
                F.expr(
                    "CAST(getbit(raised, drug_bit) - getbit(lowered, drug_bit) AS INT)"
                ),
            )
            .filter("dose_direction <> 0")
            .select(
                "message_id",
                "medication_name",
                "encounter_id",
                "patient_id",
                "sent_at",
                "dose_direction",
            )
        )
