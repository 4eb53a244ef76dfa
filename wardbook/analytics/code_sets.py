"""Distinct diagnosis codes per encounter id, computed without shuffling the codes of single-row ids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.models.staging import DIAGNOSIS_COLUMNS, UNPIVOT_DIAGNOSES_EXPR
from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import stash, materialize_with_size

CODES = tuple(DIAGNOSIS_COLUMNS.values())


class CodeSets(NamedTuple):
    """Diagnosis codes per encounter id, with ``readmitted_30d_flag`` set to 1 if any row of the id is flagged.

    Nearly all ids have one row: ``single`` keeps those in wide format, with duplicate codes set to null. A
    duplicated id can have any number of codes across its rows, so ``pooled`` uses long format: one row per id
    and code, with the code's lowest ``diagnosis_position``.
    """

    single: DataFrame
    pooled: DataFrame

    def long_form(self) -> DataFrame:
        """Return all ids in long format, with the same columns as ``pooled``."""
        return _unpivot_codes(self.single).unionByName(self.pooled)


def build_code_sets(encounters: DataFrame) -> CodeSets:
    """Build the set of distinct diagnosis codes for each staged encounter id."""
    duplicate_ids = materialize_with_size(
        encounters.groupBy("encounter_id")
        .agg(F.count("*").alias("copies"), F.max(OUTCOME_COLUMN).alias(OUTCOME_COLUMN))
        .filter("copies > 1")
        .drop("copies")
    )
    first_col, second_col, third_col = CODES
    single_row_codes = lookup_join(
        encounters, duplicate_ids, ["encounter_id"], "left_anti"
    ).select(
        "encounter_id",
        OUTCOME_COLUMN,
        first_col,
        F.nullif(second_col, first_col).alias(second_col),
        F.nullif(F.nullif(third_col, first_col), second_col).alias(third_col),
    )
    pooled_codes = (
        _unpivot_codes(
            lookup_join(
                encounters.drop(OUTCOME_COLUMN),
                duplicate_ids,
                ["encounter_id"],
                "inner",
            )
        )
        .groupBy("encounter_id", OUTCOME_COLUMN, "icd9_code")
        .agg(F.min("diagnosis_position").alias("diagnosis_position"))
    )
    return CodeSets(single_row_codes, stash(pooled_codes))


def _unpivot_codes(encounters: DataFrame) -> DataFrame:
    return encounters.selectExpr(
        "encounter_id", OUTCOME_COLUMN, UNPIVOT_DIAGNOSES_EXPR
    ).filter("icd9_code IS NOT NULL")
