"""Means, percentages and ratios of totals. Arguments are column names or SQL expression strings.

Published metrics are rounded once, to two decimal places and half away from zero. Integer arithmetic avoids
both floating-point error and the double rounding of an intermediate decimal, regardless of row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOME_TOTALS = ("total_encounters", "total_readmissions_30d")


def _divide_to_decimal(numerator: str, denominator: str, factor: int) -> Column:
    dividend = f"CAST({numerator} AS BIGINT)"
    divisor = f"CAST({denominator} AS BIGINT)"
    hundredths = f"(({dividend} * {200 * factor} + IF({dividend} < 0, -{divisor}, {divisor})) DIV (2 * {divisor}))"
    return F.expr(
        f"IF({divisor} > 0, CAST({hundredths} * 0.01BD AS DECIMAL(12, 2)), NULL)"
    )


def exact_mean(total: str, count: str) -> Column:
    """Return ``total / count`` for integer inputs as DECIMAL(12, 2), or null if the count is 0."""
    return _divide_to_decimal(total, count, 1)


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` for integers as DECIMAL(12, 2), or null if the denominator is 0."""
    return _divide_to_decimal(numerator, denominator, 100)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient, or null if the denominator is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )


def outcome_totals(outcome_col: str = "readmitted_30d_flag") -> list[Column]:
    """Return the ``total_encounters`` and ``total_readmissions_30d`` aggregates used by every readmission rate."""
    return [
        F.count("*").alias("total_encounters"),
        F.sum(outcome_col).alias("total_readmissions_30d"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated totals."""
    return [F.sum(column).alias(column) for column in columns]


def readmission_rate() -> Column:
    """Compute ``readmission_rate_30d_pct`` from the :func:`outcome_totals` columns."""
    return percent("total_readmissions_30d", "total_encounters").alias(
        "readmission_rate_30d_pct"
    )


def pooled_rate() -> Column:
    """Aggregate the :func:`outcome_totals` columns into a pooled, unrounded readmission rate."""
    return safe_divide("sum(total_readmissions_30d)", "sum(total_encounters)")


def cumulative_shares(order_by: str) -> list[Column]:
    """Return the cumulative percentages of encounters and readmissions, ordered by the SQL expression ``order_by``.

    The window is unpartitioned, so use this only on aggregated reports with a fixed row count, such as percentiles.
    """
    shares = {
        "cumulative_encounters_pct": "total_encounters",
        "cumulative_readmissions_pct": "total_readmissions_30d",
    }
    return [
        percent(
            f"sum({total_col}) OVER (ORDER BY {order_by})", f"sum({total_col}) OVER ()"
        ).alias(output_col)
        for output_col, total_col in shares.items()
    ]


def wilson_interval(
    events_col: str, trials_col: str, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper Wilson score bounds of a proportion, exactly 0 and 1 at the extremes."""
    events = F.col(events_col).cast("double")
    trials = F.col(trials_col).cast("double")
    centre = (events + z * z / 2) / (trials + z * z)
    margin = (
        z * F.sqrt(events * (trials - events) / trials + z * z / 4) / (trials + z * z)
    )
    return (
        F.when(events == 0, 0.0).otherwise(centre - margin),
        F.when(events == trials, 1.0).otherwise(centre + margin),
    )
