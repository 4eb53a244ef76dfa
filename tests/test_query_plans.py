"""Tests for physical plan properties that matter at scale but do not show in results on small datasets."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from wardbook.catalog import QUERIES
from wardbook.inputs import Inputs
from wardbook.sources.feed import get_current_stays

# The JVM does not JIT-compile methods larger than this, so they run about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "stg_encounters",
        "stg_diagnoses",
        "stg_medications",
        "int_age_numeric",
        "int_icd9_grouped",
    ],
)
def test_staging_view_has_one_scan_and_no_shuffle(spark, messy_dir, name):
    plan = get_query_plan(QUERIES[name](spark, messy_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


def test_fact_has_no_shuffle_and_patient_dimension_has_one(spark, messy_dir):
    inputs = Inputs(spark, messy_dir)
    assert get_query_plan(inputs.fact).count("Exchange") == 0
    patients_plan = get_query_plan(inputs.patients)
    assert (patients_plan.count("FileScan"), patients_plan.count("Exchange")) == (1, 1)
    assert "partial_max" in patients_plan


def test_report_prunes_columns_and_pushes_down_filters(spark, messy_dir):
    plan = get_query_plan(
        QUERIES["a1c_testing_outcomes"](spark, messy_dir), "formatted"
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "encounter_id",
        "diag_1",
        "a1cresult",
        "med_change",
        "readmitted",
    ]
    assert "PushedFilters: [IsNotNull(encounter_id)]" in plan


def test_superseded_messages_are_dropped_before_shuffle(spark, messy_dir):
    _, before_shuffle = get_query_plan(
        get_current_stays(Inputs(spark, messy_dir).feed)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "load_profile",
        "unaccepted_values",
        "encounter_medication_summary",
        "medication_by_diagnosis",
        "lace_scores",
    ],
)
def test_codegen_for_wide_rows_is_within_jit_size_limit(
    spark, messy_dir, with_settings, name
):
    with_settings({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(QUERIES[name](spark, messy_dir), "codegen"),
    )
    assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
