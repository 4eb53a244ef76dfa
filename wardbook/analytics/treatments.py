"""Medication reports built from the raw table. A stay's 23 drugs are shuffled as bitmasks rather than as 23 rows."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import icd9, medications, rates, sql
from wardbook.functions.medications import DRUG_NAMES
from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.models.staging import RAW_OUTCOME
from wardbook.operators.itemsets import find_frequent_itemsets
from wardbook.operators.joins import with_group_totals
from wardbook.operators.reshape import with_default_rows
from wardbook.storage.scratch import stash

_RAW_CODES = ("diag_1", "diag_2", "diag_3")


def medication_outcomes(raw_df: DataFrame) -> DataFrame:
    """Compute usage and readmission rates per drug and dose status, compared with stays without the drug.

    Unrecognized statuses are reported in separate rows.
    """
    status_counts_df = stash(
        medications.unpivot_drugs(_prepare_stays(raw_df), keep=[OUTCOME_COLUMN])
        .groupBy("medication_name", "dose_status")
        .agg(*rates.outcome_totals())
        .withColumn(
            "rate", rates.safe_divide("total_readmissions_30d", "total_encounters")
        )
    )
    with_baseline_df = with_group_totals(
        status_counts_df,
        ["medication_name"],
        all_encounters=F.sum("total_encounters"),
        rate_without=F.max(
            F.when(F.col("dose_status") == medications.NOT_TAKEN, F.col("rate"))
        ),
    )
    return with_baseline_df.select(
        "medication_name",
        "dose_status",
        *rates.OUTCOME_TOTALS,
        rates.readmission_rate(),
        rates.percent("total_encounters", "all_encounters").alias(
            "share_of_encounters_pct"
        ),
        rates.safe_divide("rate", "rate_without").alias("relative_risk"),
    )


def build_regimens(raw_df: DataFrame) -> DataFrame:
    """Return the drugs taken and dose change counts per encounter ID, merging rows with duplicate IDs."""
    takes_insulin = sql.has_bit("taken", DRUG_NAMES.index("insulin"))
    return _aggregate_by_encounter_id(raw_df).select(
        "encounter_id",
        F.expr(sql.join_bit_names("taken", DRUG_NAMES, "+")).alias("regimen"),
        F.bit_count("taken").alias("drugs_taken"),
        F.bit_count("raised").alias("drugs_raised"),
        F.bit_count("lowered").alias("drugs_lowered"),
        F.expr(sql.flag(takes_insulin)).alias("on_insulin_flag"),
    )


def medication_by_diagnosis(raw_df: DataFrame) -> DataFrame:
    """Count encounters, drug usage and dose changes per diagnosis category (in any position) and drug."""
    bitmask_counts_df = (
        _aggregate_by_encounter_id(raw_df)
        .groupBy("categories", "taken", F.expr("raised | lowered").alias("changed"))
        .agg(F.count("*").alias("encounters"))
    )
    group_keys = ["diagnosis_category", "medication_name"]
    explode_categories_expr = f"posexplode({sql.array(icd9.CATEGORY_NAMES)}) AS (category_bit, diagnosis_category)"
    counts_df = (
        bitmask_counts_df.selectExpr("*", explode_categories_expr)
        .filter(sql.has_bit("categories", "category_bit"))
        .selectExpr("*", medications.explode_drugs())
        .groupBy(*group_keys)
        .agg(
            F.sum("encounters").alias("category_encounters"),
            F.expr("sum(encounters * getbit(taken, drug_bit))").alias(
                "taking_encounters"
            ),
            F.expr("sum(encounters * getbit(changed, drug_bit))").alias(
                "changed_encounters"
            ),
        )
    )
    default_rows = (
        dict(zip(group_keys, key_values))
        for key_values in product(icd9.CATEGORY_NAMES, DRUG_NAMES)
    )
    return (
        with_default_rows(counts_df, group_keys, default_rows)
        .fillna(0)
        .withColumn(
            "taking_pct", rates.percent("taking_encounters", "category_encounters")
        )
    )


def frequent_patterns(
    raw_df: DataFrame, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all itemsets of prescribed drugs and diagnosis categories present in at least ``min_support`` of stays."""
    items = [
        *(f"drug:{name}" for name in DRUG_NAMES),
        *(f"dx:{name}" for name in icd9.CATEGORY_NAMES),
    ]
    basket_bitmask = F.expr(
        f"{medications.drug_bitmask(medications.is_prescribed)} | shiftleft(categories, {len(DRUG_NAMES)})"
    )
    baskets_df = stash(
        _prepare_stays(raw_df)
        .withColumn("basket", basket_bitmask)
        .groupBy("basket")
        .agg(*rates.outcome_totals())
    )
    total_stays = baskets_df.agg(F.sum("total_encounters")).first()[0] or 0
    min_count = max(1, math.ceil(total_stays * min_support))
    return find_frequent_itemsets(
        baskets_df, len(items), rates.OUTCOME_TOTALS, min_count
    ).select(
        F.expr(sql.join_bit_names("subset", items, "+")).alias("pattern"),
        F.bit_count("subset").alias("pattern_size"),
        *rates.OUTCOME_TOTALS,
    )


def _prepare_stays(raw_df: DataFrame) -> DataFrame:
    """Drop rows with a null encounter ID, and add the outcome flag and the diagnosis ``categories`` bitmask."""
    return raw_df.filter("encounter_id IS NOT NULL").selectExpr(
        "*",
        f"{RAW_OUTCOME} AS {OUTCOME_COLUMN}",
        f"{icd9.category_bitmask(_RAW_CODES)} AS categories",
    )


def _aggregate_by_encounter_id(raw_df: DataFrame) -> DataFrame:
    """Combine the ``categories``, ``taken``, ``raised`` and ``lowered`` bitmasks per encounter ID with bitwise OR."""
    bitmasks = {
        "categories": "categories",
        "taken": medications.drug_bitmask(medications.is_taken),
        "raised": medications.drug_bitmask(medications.is_raised),
        "lowered": medications.drug_bitmask(medications.is_lowered),
    }
    return (
        _prepare_stays(raw_df)
        .groupBy("encounter_id")
        .agg(*(F.bit_or(F.expr(mask)).alias(name) for name, mask in bitmasks.items()))
    )
