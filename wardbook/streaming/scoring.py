"""Score incoming stays with a saved readmission model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.models.marts import build_fact_from_raw
from wardbook.risk import prediction
from wardbook.sources.feed import get_upsert_messages
from wardbook.streaming.job import AppendStreamJob
from wardbook.streaming.redeliveries import deduplicate_stream


class RiskScores(AppendStreamJob):
    """Emits one risk score per distinct upsert message, along with the message's reported outcome."""

    columns = (
        "message_id bigint, encounter_id bigint, reported_30d_flag int, risk double"
    )

    def __init__(self, spark: SparkSession, folder: str, model_path: str):
        super().__init__(spark, folder)
        self.model_path = model_path

    def transform(self, source_df: DataFrame) -> DataFrame:
        stays_df = build_fact_from_raw(
            get_upsert_messages(source_df), keep=["message_id"]
        )
        scores_df = prediction.score(
            prediction.load(self.model_path), stays_df
        ).selectExpr(
            "message_id",
            "encounter_id",
            "readmitted_30d_flag AS reported_30d_flag",
            "risk",
        )
        return deduplicate_stream(scores_df, ["message_id"])
