"""Readmission metrics cubed over diagnosis category, age group, gender and race.

A plain cube with a distinct count would shuffle 16 copies of every stay. Instead, additive measures are
pre-aggregated at the finest grain before cubing, and the non-additive distinct patient count uses 4 grouping sets.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ages, icd9, rates, sql
from wardbook.models.marts import CATEGORY_COLUMN

DRILL_COLUMNS = (CATEGORY_COLUMN, "age_group", "gender", "race")

# Each column's bit in ``level`` (Spark's grouping ID), set when the row is a subtotal over that column.
_LEVEL_BITS = {CATEGORY_COLUMN: 8, "age_group": 4, "gender": 2, "race": 1}

# There are 45 (category, age group) combinations, so all of a patient's combinations fit in one 64-bit mask.
_COMBINATIONS = tuple(product(icd9.CATEGORY_NAMES, ages.GROUPS))

_ADDITIVE_MEASURES = (*rates.OUTCOME_TOTALS, "bed_days", "timed_encounters")


def build_drilldown(fact: DataFrame) -> DataFrame:
    """Build the cube over ``DRILL_COLUMNS``; ``grouped_by`` distinguishes subtotals from null dimension values."""
    return (
        _compute_subtotals(fact)
        .unionByName(_count_distinct_patients(fact), allowMissingColumns=True)
        .groupBy("level", *DRILL_COLUMNS)
        .agg(*rates.sum_columns("total_patients", *_ADDITIVE_MEASURES))
        .select(
            _grouped_by_label().alias("grouped_by"),
            *DRILL_COLUMNS,
            F.coalesce("total_patients", F.lit(0)).alias("total_patients"),
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
            rates.exact_mean("bed_days", "timed_encounters").alias(
                "avg_length_of_stay_days"
            ),
        )
    )


def _grouped_by_label() -> Column:
    names = (
        F.when(F.col("level").bitwiseAND(bit) == 0, name)
        for name, bit in _LEVEL_BITS.items()
    )
    return F.when(F.col("level") == sum(_LEVEL_BITS.values()), "total").otherwise(
        F.concat_ws(",", *names)
    )


def _compute_subtotals(fact: DataFrame) -> DataFrame:
    base_totals = fact.groupBy(*DRILL_COLUMNS).agg(
        *rates.outcome_totals(),
        F.sum("length_of_stay_days").alias("bed_days"),
        F.count("length_of_stay_days").alias("timed_encounters"),
    )
    return base_totals.cube(*DRILL_COLUMNS).agg(
        F.grouping_id().alias("level"), *rates.sum_columns(*_ADDITIVE_MEASURES)
    )


def _count_distinct_patients(fact: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact distinct patient count for each cube cell.

    Gender and race are free text and need grouping sets. Within each set, patients are counted by their bitmask
    of (category, age group) combinations, and each count is assigned to every cell whose mask overlaps it.
    """
    category_index = (
        f"(array_position({sql.array(icd9.CATEGORY_NAMES)}, {CATEGORY_COLUMN}) - 1)"
    )
    age_index = f"(array_position({sql.array(ages.GROUPS)}, age_group) - 1)"
    bit_index = f"CAST({category_index} * {len(ages.GROUPS)} + {age_index} AS INT)"
    cells = ", ".join(
        _grouping_struct(*cell)
        for cell in product((*icd9.CATEGORY_NAMES, None), (*ages.GROUPS, None))
    )
    keys = ["patient_id", "gender", "race"]
    return (
        fact.filter("patient_id IS NOT NULL")
        .selectExpr(*keys, f"shiftleft(1L, {bit_index}) AS seen_in")
        .groupingSets(
            [keys, ["patient_id", "gender"], ["patient_id", "race"], ["patient_id"]],
            *keys,
        )
        .agg(
            F.grouping_id().alias("person_level"), F.bit_or("seen_in").alias("seen_in")
        )
        .groupBy("person_level", "gender", "race", "seen_in")
        .agg(F.count("*").alias("total_patients"))
        .selectExpr(
            "*",
            f"inline(array({cells})) AS ({CATEGORY_COLUMN}, age_group, cell_level, covered)",
        )
        .filter("(seen_in & covered) <> 0")
        .selectExpr(
            "cell_level + person_level AS level", *DRILL_COLUMNS, "total_patients"
        )
    )


def _grouping_struct(category: str | None, age_group: str | None) -> str:
    """Build a SQL struct of category, age group, grouping level and combination bitmask; ``None`` means all values."""
    level = _LEVEL_BITS[CATEGORY_COLUMN] * (category is None) + _LEVEL_BITS[
        "age_group"
    ] * (age_group is None)
    combination_mask = sum(
        1 << bit
        for bit, (candidate_category, candidate_age_group) in enumerate(_COMBINATIONS)
        if category in (None, candidate_category)
        and age_group in (None, candidate_age_group)
    )
    return f"struct({sql.literal(category)}, {sql.literal(age_group)}, {level}, {combination_mask}L)"
