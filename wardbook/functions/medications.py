"""Diabetes drug columns and SQL expressions for their dose status. Status predicates never evaluate to null."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from wardbook.functions import sql

# The drug columns of an encounter record, in file order.
DRUG_COLUMNS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)
DRUG_NAMES = tuple(column.replace("_", "-") for column in DRUG_COLUMNS)

# Select expressions that alias each drug column to its drug name.
NAMED_DRUG_COLUMNS = tuple(
    f"{column} AS {sql.identifier(name)}"
    for column, name in zip(DRUG_COLUMNS, DRUG_NAMES)
)

# Valid dose statuses for a drug column.
DOSE_STATUSES = NOT_TAKEN, STEADY, RAISED, LOWERED = ("No", "Steady", "Up", "Down")


def is_taken(status: str) -> str:
    """Return a SQL predicate that is false only for ``No``; a null or unknown status counts as taken."""
    return f"(NOT {sql.is_in_null_safe(status, [NOT_TAKEN])})"


def is_prescribed(status: str) -> str:
    """Return a SQL predicate that is true only if the status explicitly confirms the drug was given."""
    return sql.is_in_null_safe(status, [STEADY, RAISED, LOWERED])


def is_raised(status: str) -> str:
    return sql.is_in_null_safe(status, [RAISED])


def is_lowered(status: str) -> str:
    return sql.is_in_null_safe(status, [LOWERED])


def is_changed(status: str) -> str:
    return sql.is_in_null_safe(status, [RAISED, LOWERED])


def dose_direction(status: str) -> str:
    """Return SQL that evaluates to 1 for a dose increase, -1 for a decrease and 0 otherwise."""
    return sql.case_when({1: is_raised(status), -1: is_lowered(status)}, 0)


def unpivot_drugs(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot the drug columns to ``medication_name`` and ``dose_status`` in one scan, preserving null statuses."""
    return df.selectExpr(*keep, *NAMED_DRUG_COLUMNS).unpivot(
        list(keep), None, "medication_name", "dose_status"
    )


def drug_bitmask(predicate: Callable[[str], str]) -> str:
    """Return SQL for a bitmask of drugs whose status satisfies ``predicate``, indexed by position in ``DRUG_COLUMNS``.

    Shuffling one integer instead of 23 long-format rows keeps the medication reports cheap.
    """
    return sql.bit_set(map(predicate, DRUG_COLUMNS))


def explode_drugs() -> str:
    """Return a select expression that generates one row per drug, with ``drug_bit`` and ``medication_name``."""
    return f"posexplode({sql.array(DRUG_NAMES)}) AS (drug_bit, medication_name)"
