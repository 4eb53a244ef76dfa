"""Resumable end-to-end pipeline from CSV files to tested marts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.models.marts import (
    CATEGORY_COLUMN,
    DIM_DIAGNOSIS_CATEGORY,
    DIM_PATIENT,
    FCT_ENCOUNTER,
)
from wardbook.plans import audit, build, load
from wardbook.storage import files
from wardbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_pipeline(
    warehouse: Warehouse,
    encounter_path: str,
    code_list_path: str | None = None,
    line_separator: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load, build and test, then return :func:`summary`. Failed data tests are reported but do not remove rows.

    Every stage fully overwrites its tables, so rerunning is always safe. Pass the ``run_id`` of an
    interrupted run to resume it and skip the stages it completed.
    """

    def run_stage(name: str, action: Callable[[], object]) -> None:
        marker_path = f"{warehouse.root}/_runs/{run_id}/{name}"
        if run_id and files.exists(warehouse.spark, marker_path):
            log.info("run %s has already finished its %s stage", run_id, name)
            return
        action()
        if run_id:
            files.touch(warehouse.spark, marker_path)

    def load_and_log_counts() -> None:
        for table_name, row_count in load.load(
            warehouse, encounter_path, code_list_path, line_separator
        ).collect():
            log.info("%s holds %d rows", table_name, row_count)

    run_stage("load", load_and_log_counts)
    run_stage("build", lambda: build.build_marts(warehouse))
    models = build.open_models(warehouse)
    run_stage("test", lambda: audit.run_data_tests(warehouse, models))
    return summary(warehouse)


def summary(warehouse: Warehouse) -> DataFrame:
    """Count encounters, patients and readmissions in the stored marts by diagnosis category and patient segment."""
    patient_totals_df = (
        warehouse.read(FCT_ENCOUNTER)
        .groupBy("patient_id", CATEGORY_COLUMN)
        .agg(*rates.outcome_totals())
    )
    segments_df = warehouse.read(DIM_PATIENT).select(
        "patient_id", "patient_encounter_segment"
    )
    category_order_df = warehouse.read(DIM_DIAGNOSIS_CATEGORY).select(
        F.col("category_name").alias(CATEGORY_COLUMN), "display_order"
    )
    return (
        patient_totals_df.join(segments_df, "patient_id", "left")
        .join(F.broadcast(category_order_df), CATEGORY_COLUMN)
        .groupBy(CATEGORY_COLUMN, "patient_encounter_segment", "display_order")
        .agg(
            F.sum("total_encounters").alias("total_encounters"),
            F.count("patient_id").alias("total_patients"),
            F.sum("total_readmissions_30d").alias("total_readmissions_30d"),
        )
    )
