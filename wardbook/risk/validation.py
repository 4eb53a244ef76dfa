"""Evaluate the factor model on held-out patients. Splits are grouped by patient to prevent leakage."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.operators.discrimination import roc_auc, build_score_histogram
from wardbook.operators.reshape import create_local_table, with_default_rows
from wardbook.risk import logistic

NUM_FOLDS = 5
AUDITED_ATTRIBUTES = ("race", "gender", "age_group")

_MIN_SAMPLES_FOR_AUC = 100
_LOSS_SCHEMA = "penalty int, fold int, train_encounters bigint, test_encounters bigint, log_loss double, overall_log_loss double"


class CrossValidationResult(NamedTuple):
    """Losses per penalty and fold, and the model refitted on all folds with the best penalty."""

    losses: DataFrame
    best_penalty: int
    model: logistic.FactorModel


def assign_fold() -> Column:
    """Return the fold number derived from ``patient_id``, or null if the ID is null."""
    return F.pmod("patient_id", F.lit(NUM_FOLDS)).cast("int")


def split_patients(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into train and test sets by patient, holding out fold 0."""
    return df.where(assign_fold() != 0), df.where(assign_fold() == 0)


def audit_subgroups(fact_df: DataFrame) -> DataFrame:
    """Evaluate calibration and discrimination on held-out patients, overall and by race, gender and age group.

    AUC is null for groups with fewer than 100 stays in either outcome class.
    """
    train_df, test_df = split_patients(fact_df)
    model = logistic.fit(
        logistic.collect_sorted_counts(logistic.count_outcomes_by_factors(train_df))
    )

    group_cols = ["attribute", "attribute_value"]
    unpivot_expr = sql.stack(
        {"all": "CAST(NULL AS STRING)", **{name: name for name in AUDITED_ATTRIBUTES}},
        *group_cols,
    )
    scored_df = test_df.withColumn("risk", model.risk()).selectExpr(
        "risk", OUTCOME_COLUMN, unpivot_expr
    )
    stay_count = F.col("positives") + F.col("negatives")
    squared_errors = F.expr("positives * pow(1 - risk, 2) + negatives * pow(risk, 2)")
    has_enough_samples = (
        F.least(F.sum("positives"), F.sum("negatives")) >= _MIN_SAMPLES_FOR_AUC
    )
    audit_df = (
        build_score_histogram(scored_df, group_cols, "risk", OUTCOME_COLUMN)
        .groupBy(*group_cols)
        .agg(
            F.sum(stay_count).alias("total_encounters"),
            F.sum("positives").alias("observed"),
            F.sum(stay_count * F.col("risk")).alias("expected"),
            (F.sum(squared_errors) / F.sum(stay_count)).alias("brier_score"),
            F.when(has_enough_samples, roc_auc()).alias("auc"),
        )
    )
    default_row = {
        "attribute": "all",
        "total_encounters": 0,
        "observed": 0,
        "expected": 0.0,
    }
    return with_default_rows(audit_df, group_cols, [default_row])


def cross_validate(
    fact_df: DataFrame, penalties: Sequence[int] = (1, 30, 1_000)
) -> CrossValidationResult:
    """Select the penalty by cross-validation. All fits reuse the per-fold counts, so the fact table is scanned once."""
    folds_df = fact_df.where("patient_id IS NOT NULL").withColumn("fold", assign_fold())
    counts_pdf = logistic.collect_sorted_counts(
        logistic.count_outcomes_by_factors(folds_df, ["fold"])
    )
    fold_sizes = counts_pdf.groupby("fold")["stays"].sum().to_dict()
    total_stays = sum(fold_sizes.values())

    rows, mean_losses = [], {}
    for penalty in penalties:
        fold_losses = {
            fold: _compute_held_out_loss(counts_pdf, fold, penalty)
            for fold in fold_sizes
        }
        mean_losses[penalty] = sum(fold_losses.values()) / max(1, total_stays)
        for fold, size in fold_sizes.items():
            rows.append(
                (
                    penalty,
                    fold,
                    total_stays - size,
                    size,
                    fold_losses[fold] / size,
                    mean_losses[penalty],
                )
            )

    best_penalty = min(mean_losses, key=mean_losses.get)
    return CrossValidationResult(
        create_local_table(fact_df.sparkSession, rows, _LOSS_SCHEMA),
        best_penalty,
        logistic.fit(counts_pdf, penalty=best_penalty),
    )


def _compute_held_out_loss(
    counts_pdf: pd.DataFrame, fold: int, penalty: float
) -> float:
    """Fit the model on all other folds and return its total loss on ``fold``."""
    train_pdf = counts_pdf[counts_pdf["fold"] != fold]
    test_pdf = counts_pdf[counts_pdf["fold"] == fold]
    return logistic.fit(train_pdf, penalty=penalty).summed_loss(test_pdf)
