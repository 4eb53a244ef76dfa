"""Monitor a deployed risk model for calibration and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions import rates
from wardbook.risk import bands

# Conventional population stability index (PSI) thresholds: stable below the first, shifted at or above the second.
_STABLE_BELOW, _SHIFTED_FROM = 0.1, 0.25


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare expected and observed readmissions in one-percentage-point bins of ``risk``.

    Cumulative columns are computed in descending risk order. With a bin as the threshold, they give the share of
    stays a care team would need to follow up and the share of readmissions it would capture.
    """
    risk_bins = scored.groupBy(
        F.floor(F.col("risk") * 100).cast("int").alias("risk_pct")
    ).agg(
        *rates.outcome_totals(),
        F.sum("risk").alias("expected_readmissions_30d"),
    )
    return risk_bins.select(
        "*", rates.readmission_rate(), *rates.cumulative_shares("risk_pct DESC")
    )


def compute_feature_drift(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between historical and recent fact rows.

    A pseudocount of 0.5 is added to every band observed in either dataset, which keeps the PSI finite when a band
    is missing from the other. The PSI is null if either dataset is empty.
    """
    combined = history.withColumn("is_recent", F.lit(False)).unionByName(
        recent.withColumn("is_recent", F.lit(True))
    )
    band_columns = [
        F.col(feature.band).alias(feature.column) for feature in bands.FEATURES
    ]
    band_counts = (
        bands.count_stays_by_bands(combined, "is_recent")
        .unpivot(["is_recent", "stays"], band_columns, "input", "band")
        .groupBy("input", "band")
        .agg(
            F.expr("sum(IF(is_recent, 0, stays))").alias("history_encounters"),
            F.expr("sum(IF(is_recent, stays, 0))").alias("recent_encounters"),
        )
    )
    for period in ("history", "recent"):
        smoothed = F.col(f"{period}_encounters") + 0.5
        band_counts = band_counts.withColumn(
            f"{period}_share",
            smoothed / F.sum(smoothed).over(Window.partitionBy("input")),
        )

    psi = F.col("stability_index")
    drift_status = (
        F.when(psi < _STABLE_BELOW, "stable")
        .when(psi < _SHIFTED_FROM, "watch")
        .when(psi >= _SHIFTED_FROM, "shifted")
    )
    return (
        band_counts.groupBy("input")
        .agg(
            *rates.sum_columns("history_encounters", "recent_encounters"),
            F.expr(
                "sum((recent_share - history_share) * ln(recent_share / history_share))"
            ).alias("stability_index"),
        )
        .withColumn(
            "stability_index",
            F.when(F.least("history_encounters", "recent_encounters") > 0, psi),
        )
        .withColumn("verdict", drift_status)
    )
