"""Discrimination metrics (ROC AUC) for readmission risk scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import rates


def build_score_histogram(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Count ``positives``, ``negatives`` and the cumulative ``negatives_below`` for each group and score.

    The histogram gives exact rank statistics without sorting the input rows. It suits low-cardinality scores,
    such as counts or the predictions of a model with categorical features.
    """
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(score_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.groupBy(*group_cols, score_col)
        .agg(
            F.sum(label_col).alias("positives"),
            F.sum(1 - F.col(label_col)).alias("negatives"),
        )
        .withColumn(
            "negatives_below",
            F.coalesce(F.sum("negatives").over(preceding_window), F.lit(0)),
        )
    )


def roc_auc() -> Column:
    """Aggregate a histogram to ROC AUC: the share of correctly ranked (positive, negative) pairs. Ties count half."""
    return rates.safe_divide(
        "sum(positives * (negatives_below + negatives / 2))",
        "CAST(sum(positives) AS DOUBLE) * sum(negatives)",
    )
