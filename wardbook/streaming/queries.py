"""Entry points that run each streaming job from a fresh checkpoint over the available feed in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.inputs import open_inputs
from wardbook.risk import prediction
from wardbook.sources.tables import stream_feed, table_path
from wardbook.storage.scratch import new_scratch_path
from wardbook.streaming import alerts, monitors, scoring, stays
from wardbook.streaming.job import StreamJob


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *settings: str
) -> DataFrame:
    feed_df = stream_feed(spark, table_path(data_dir, "encounter_feed"))
    return job(spark, new_scratch_path(spark, "stream"), *settings).catch_up(feed_df)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current encounter fact table, accounting for updates, deletes and out-of-order messages."""
    return _run_stream_job(stays.FactUpsert, spark, data_dir)


def stream_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current readmission metrics for the nine diagnosis categories."""
    return _run_stream_job(stays.CategoryRates, spark, data_dir)


def stream_patient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's current lifetime totals and volume segment."""
    return _run_stream_job(stays.PatientTotals, spark, data_dir)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics covering redeliveries, source test failures and late reports."""
    return _run_stream_job(monitors.FeedQuality, spark, data_dir)


def stream_dose_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported dose increase or decrease, without duplicates."""
    return _run_stream_job(monitors.DoseChanges, spark, data_dir)


def stream_hospital_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge and readmission counts per hospital over four-week windows that slide weekly."""
    return _run_stream_job(monitors.HospitalWindows, spark, data_dir)


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each stay that began within 30 days of an earlier discharge."""
    return _run_stream_job(alerts.ReadmissionAlerts, spark, data_dir)


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical encounters and return the readmission risk of every incoming stay."""
    model_path = new_scratch_path(spark, "model")
    prediction.train(open_inputs(spark, data_dir).fact).save(model_path)
    return _run_stream_job(scoring.RiskScores, spark, data_dir, model_path)
