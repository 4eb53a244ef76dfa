"""Data tests and data quality reports for a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.inputs import open_inputs
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans import audit, build
from wardbook.quality import checks, diagnostics, reconciliation, suite
from wardbook.sources import encounter_csv


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five data tests on the raw table."""
    return checks.run_checks(
        {RAW_ENCOUNTERS: open_inputs(spark, data_dir).raw}, suite.SOURCE_CHECKS
    )


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 data tests on the staging views."""
    views = build.create_views(open_inputs(spark, data_dir).scratch_warehouse())
    return checks.run_checks(views, suite.STAGING_CHECKS)


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 26 data tests on the materialized fact and dimension tables."""
    marts = build.build_marts(open_inputs(spark, data_dir).scratch_warehouse())
    return checks.run_checks(marts, suite.MART_CHECKS)


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run all 61 data tests on them, and return the stored result of each test."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    return audit.run_data_tests(warehouse, build.build(warehouse))


def check_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run all 61 data tests on them, and return the pass/fail status of each table."""
    return checks.summarize_by_model(check_report(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and list every value that fails one of the 61 data tests, with its row count."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    tables = {RAW_ENCOUNTERS: warehouse.read(RAW_ENCOUNTERS), **build.build(warehouse)}
    return checks.list_violations(tables, suite.ALL_CHECKS)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each materialized mart against its upstream table by key, comparing all columns."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.reconcile(inputs.raw, *inputs.stored_marts().values())


def source_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid raw rows separately, and return the quarantined rows with their rule violations."""
    quarantined = audit.quarantine(open_inputs(spark, data_dir).scratch_warehouse())
    return quarantined.select("encounter_id", "patient_nbr", "readmitted", "reasons")


def duplicate_encounter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate encounter ids, whether their rows conflict, and the resulting join fan-out."""
    return diagnostics.find_duplicate_ids(open_inputs(spark, data_dir).raw)


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value that fails an accepted-values test, with its count and first encounter id."""
    return diagnostics.unaccepted_values(open_inputs(spark, data_dir).raw)


def unparsable_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed diagnosis codes, which fail a strict build and are otherwise mapped to Other."""
    return diagnostics.find_malformed_codes(open_inputs(spark, data_dir).raw)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-value counts, distinct count and most frequent value of every raw column."""
    return diagnostics.profile_columns(open_inputs(spark, data_dir).raw)


def extract_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which encounters the CSV extract would add, change or drop if it replaced the raw table."""
    inputs = open_inputs(spark, data_dir)
    return diagnostics.diff_raw_snapshots(
        inputs.raw, encounter_csv.parse_valid_rows(inputs.extract)
    )
