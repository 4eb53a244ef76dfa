"""Risk model features, each bucketed into a few bands.

The bands have about 100,000 combinations. A single pass counts the stays in each, and Spark ML then trains on that
weighted aggregate. Every stay contributes to the fit, but training cost does not grow with the number of stays.
Features exclude ids and readmission columns. Band 0 is the default for nulls and unmatched values.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ages, icd9, sql
from wardbook.operators.reshape import create_local_table
from wardbook.sources.code_lists import FINAL_DISPOSITIONS, HOME_DISPOSITIONS
from wardbook.storage.scratch import stash


class BandedFeature(NamedTuple):
    """A fact column and the SQL conditions for its bands, numbered from 1. The last match takes precedence."""

    column: str
    conditions: tuple[str, ...]

    @property
    def band(self) -> str:
        """The name of the band index column."""
        return f"{self.column}_band"

    @property
    def band_count(self) -> int:
        return len(self.conditions) + 1

    def select_item(self) -> str:
        conditions_desc = dict(reversed(list(enumerate(self.conditions, 1))))
        return f"{sql.case_when(conditions_desc, 0)} AS {self.band}"


def _band_by_thresholds(column: str, *thresholds: int) -> BandedFeature:
    return BandedFeature(column, tuple(f"{column} >= {value}" for value in thresholds))


def _band_by_categories(
    column: str, groups: Iterable[Iterable[sql.Constant]]
) -> BandedFeature:
    return BandedFeature(column, tuple(sql.is_in(column, values) for values in groups))


FEATURES = (
    _band_by_thresholds("num_inpatient_prior_year", 1, 2, 3, 4, 5, 7),
    _band_by_thresholds("num_emergency_prior_year", 1, 2),
    _band_by_thresholds("length_of_stay_days", 4, 8),
    _band_by_thresholds("num_diagnoses", 5, 8),
    _band_by_thresholds("a1c_tested_flag", 1),
    _band_by_thresholds("medication_changed_flag", 1),
    _band_by_categories("age_group", ([group] for group in ages.GROUP_AGES)),
    _band_by_categories(
        "primary_diagnosis_category",
        ([name] for name in icd9.CATEGORY_NAMES if name != icd9.OTHER),
    ),
    _band_by_categories(
        "discharge_disposition_id", (HOME_DISPOSITIONS, FINAL_DISPOSITIONS)
    ),
)
FEATURE_COLUMNS = tuple(feature.column for feature in FEATURES)
BAND_COLUMNS = tuple(feature.band for feature in FEATURES)
BAND_SELECT = tuple(feature.select_item() for feature in FEATURES)


def with_bands(stays: DataFrame) -> DataFrame:
    """Add the ``BAND_COLUMNS`` to fact rows."""
    return stays.selectExpr("*", *BAND_SELECT)


def count_stays_by_bands(stays: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``stays`` for each observed combination of bands and ``group_columns``."""
    return (
        with_bands(stays)
        .groupBy(*BAND_COLUMNS, *group_columns)
        .agg(F.count("*").alias("stays"))
    )


def build_training_examples(stays: DataFrame, label_column: str) -> DataFrame:
    """Aggregate stays into training examples with band columns, a 0/1 ``label`` and a ``weight``.

    A pseudocount of 0.5 per label is spread across all bands, so a model can be fitted with few or no stays.
    """
    max_band_count = max(feature.band_count for feature in FEATURES)
    prior = [
        (
            *(band % feature.band_count for feature in FEATURES),
            label,
            0.5 / max_band_count,
        )
        for band in range(max_band_count)
        for label in (0, 1)
    ]
    schema = (
        ", ".join(f"{name} int" for name in (*BAND_COLUMNS, "label"))
        + ", weight double"
    )
    examples = create_local_table(stays.sparkSession, prior, schema).union(
        count_stays_by_bands(stays, label_column)
    )
    # The aggregate is bounded in size, so use one sorted partition for deterministic fits and fast iterations.
    return stash(examples.repartition(1).sortWithinPartitions(*examples.columns))
