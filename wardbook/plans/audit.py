"""Run data quality checks on the warehouse and quarantine invalid raw rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wardbook.models import marts
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.quality import checks, diagnostics, reconciliation, suite
from wardbook.storage.warehouse import Relation, Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS = Relation(
    "quality", "check_results", "The result of each data test in the last test run."
)
QUARANTINED_ROWS = Relation(
    "quality", "quarantined_rows", "Raw rows that break a rule, with all their reasons."
)
CLEAN_ROWS = Relation("quality", "clean_rows", "Raw rows that break no rule.")


def run_data_tests(
    warehouse: Warehouse,
    models: Mapping[Relation, DataFrame],
    check_suite: Sequence[checks.Check] = suite.ALL_CHECKS,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run ``check_suite`` on the raw table and the built ``models``, then store and return the results.

    A failed test does not block other tests or modify any model. Failures are logged and stored as ``passed = false``.
    With ``raise_on_failure``, they raise :class:`~wardbook.quality.checks.DataTestError` after the results are stored.
    """
    tables = {RAW_ENCOUNTERS: warehouse.read(RAW_ENCOUNTERS), **models}
    results_df = warehouse.replace(
        CHECK_RESULTS, checks.run_checks(tables, check_suite).coalesce(1)
    )
    failures = checks.describe_failures(results_df)
    if failures:
        message = f"{len(failures)} of {len(check_suite)} data tests failed: {'; '.join(failures)}"
        if raise_on_failure:
            raise checks.DataTestError(message)
        log.warning(message)
    return results_df


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Reconcile each stored mart against its source table."""
    tables = (
        RAW_ENCOUNTERS,
        marts.FCT_ENCOUNTER,
        marts.DIM_PATIENT,
        marts.DIM_DIAGNOSIS_CATEGORY,
    )
    return reconciliation.reconcile(*map(warehouse.read, tables))


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Split the raw table into clean and quarantined tables, and return the quarantined rows with their ``reasons``."""
    validated_df = diagnostics.with_rule_violations(warehouse.read(RAW_ENCOUNTERS))
    clean_version = warehouse.stage(
        CLEAN_ROWS, validated_df.filter("reasons = ''").drop("reasons")
    )
    quarantined_version = warehouse.stage(
        QUARANTINED_ROWS, validated_df.filter("reasons <> ''")
    )
    warehouse.publish(CLEAN_ROWS, clean_version)
    return warehouse.publish(QUARANTINED_ROWS, quarantined_version)
