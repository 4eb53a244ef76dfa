"""Reports on individual diagnosis codes and on categories across the three diagnosis positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.analytics.code_sets import build_code_sets
from wardbook.functions import icd9, rates
from wardbook.models.marts import CATEGORY_COLUMN
from wardbook.models.staging import DIAGNOSIS_COLUMNS
from wardbook.operators.joins import with_group_totals
from wardbook.operators.ranking import get_top_n_per_key
from wardbook.storage.scratch import stash


def position_patterns(encounters: DataFrame) -> DataFrame:
    """Aggregate readmissions by first, second and third diagnosis category (null for a missing diagnosis)."""
    category_columns = {
        f"category_{position}": code_column
        for position, code_column in DIAGNOSIS_COLUMNS.items()
    }
    return (
        icd9.with_categories(encounters, category_columns)
        .groupBy(*category_columns)
        .agg(*rates.outcome_totals())
        .withColumn(
            "primary_encounters",
            F.sum("total_encounters").over(Window.partitionBy("category_1")),
        )
        .select(
            *category_columns,
            *rates.OUTCOME_TOTALS,
            rates.readmission_rate(),
            rates.percent("total_encounters", "primary_encounters").alias(
                "share_of_primary_pct"
            ),
        )
    )


def top_codes(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's top primary codes by readmission count, with their share of its readmissions."""
    code_column = "primary_diagnosis_icd9"
    per_code = stash(
        fact.filter(F.col(code_column).isNotNull())
        .groupBy(code_column)
        .agg(*rates.outcome_totals())
    )
    codes = icd9.with_categories(per_code, {CATEGORY_COLUMN: code_column})
    with_totals = with_group_totals(
        codes, [CATEGORY_COLUMN], category_readmissions=F.sum("total_readmissions_30d")
    )
    order_by = [
        F.desc("total_readmissions_30d"),
        F.desc("total_encounters"),
        F.asc(code_column),
    ]
    return get_top_n_per_key(
        with_totals, [CATEGORY_COLUMN], order_by, top_n, "code_rank"
    ).select(
        CATEGORY_COLUMN,
        "code_rank",
        code_column,
        *rates.OUTCOME_TOTALS,
        rates.readmission_rate(),
        rates.percent("total_readmissions_30d", "category_readmissions").alias(
            "share_of_category_pct"
        ),
    )


def any_position_counts(encounters: DataFrame) -> DataFrame:
    """Count distinct encounters and readmissions per code across all diagnosis positions."""
    counts = (
        build_code_sets(encounters)
        .long_form()
        .groupBy("icd9_code")
        .agg(
            *rates.outcome_totals(),
            F.count_if(F.col("diagnosis_position") == 1).alias("primary_encounters"),
        )
    )
    return icd9.with_categories(counts, {"diagnosis_category": "icd9_code"}).select(
        "icd9_code",
        "diagnosis_category",
        "total_encounters",
        "primary_encounters",
        "total_readmissions_30d",
        rates.readmission_rate(),
    )
