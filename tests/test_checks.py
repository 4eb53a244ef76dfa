"""Tests for the data quality check runner and the declared check suite."""

from __future__ import annotations

from collections import Counter

from tests.compare import collect_sorted_rows
from wardbook.operators.reshape import create_local_table
from wardbook.quality import checks, suite
from wardbook.storage.warehouse import Relation

BEDS = Relation("marts", "beds")
BED_CHECKS = checks.define_checks(
    BEDS,
    unique=["bed"],
    not_null=["bed", "ward"],
    accepted={"ward": ["A", "O'Hare"], "in_use": [0, 1]},
)


def beds(spark):
    rows = [
        (1, "A", 0),
        (1, "a", 1),
        (1, "a", 2),
        (2, "", None),
        (None, "O'Hare", 2),
        (None, "A", 1),
    ]
    return {BEDS: create_local_table(spark, rows, "bed int, ward string, in_use int")}


def test_not_null_counts_rows_and_other_checks_count_distinct_values(spark):
    results_df = checks.run_checks(beds(spark), BED_CHECKS)
    assert collect_sorted_rows(results_df.drop("model_name")) == [
        ("bed", "not_null", 2, False),
        ("bed", "unique", 1, False),
        ("in_use", "accepted_values", 1, False),
        ("ward", "accepted_values", 2, False),
        ("ward", "not_null", 0, True),
    ]
    assert collect_sorted_rows(checks.summarize_by_model(results_df)) == [
        ("beds", 5, 4, 6, False)
    ]


def test_violations_include_failing_values(spark):
    assert collect_sorted_rows(
        checks.list_violations(beds(spark), BED_CHECKS).drop("model_name")
    ) == [
        ("bed", "not_null", None, 2),
        ("bed", "unique", "1", 3),
        ("in_use", "accepted_values", "2", 2),
        ("ward", "accepted_values", "", 1),
        ("ward", "accepted_values", "a", 2),
    ]


def test_suite_declares_each_check_once():
    assert (
        len({(check.model, check.column, check.kind) for check in suite.ALL_CHECKS})
        == 61
    )
    assert Counter(check.kind for check in suite.ALL_CHECKS) == {
        "not_null": 28,
        "unique": 6,
        "accepted_values": 27,
    }
