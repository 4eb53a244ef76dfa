"""Build each of the eight models independently from a data directory's raw table and return it as published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.inputs import open_inputs
from wardbook.models import marts, staging
from wardbook.plans import build


def stg_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters with standard names, missing-value markers as nulls, and medication and readmission flags."""
    return build.create_view(
        open_inputs(spark, data_dir).scratch_warehouse(), staging.STG_ENCOUNTERS
    )


def stg_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter and non-null diagnosis position."""
    return build.create_view(
        open_inputs(spark, data_dir).scratch_warehouse(), staging.STG_DIAGNOSES
    )


def stg_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per encounter and drug, with usage and dose-change flags."""
    return build.create_view(
        open_inputs(spark, data_dir).scratch_warehouse(), staging.STG_MEDICATIONS
    )


def int_age_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's age bracket with its midpoint and age group."""
    return build.create_view(
        open_inputs(spark, data_dir).scratch_warehouse(), staging.INT_AGE_NUMERIC
    )


def int_icd9_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diagnosis with the type, numeric root and clinical category of its ICD-9 code."""
    return build.create_view(
        open_inputs(spark, data_dir).scratch_warehouse(), staging.INT_ICD9_GROUPED
    )


def fct_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the encounter fact table: stays with age, primary diagnosis category, risk flags and outcomes."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    build.build_marts(warehouse, dimensions=[])
    return warehouse.read(marts.FCT_ENCOUNTER)


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the patient dimension: latest demographics, lifetime totals and rates, and a volume segment."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    build.build_marts(warehouse, dimensions=[marts.DIM_PATIENT])
    return warehouse.read(marts.DIM_PATIENT)


def dim_diagnosis_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the category dimension in display order: volume, readmission rate and mean length of stay."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    build.build_marts(warehouse, dimensions=[marts.DIM_DIAGNOSIS_CATEGORY])
    return warehouse.read(marts.DIM_DIAGNOSIS_CATEGORY).orderBy("display_order")
