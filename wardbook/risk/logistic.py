"""Ridge logistic regression on the categorical factors of a stay, fitted exactly in one pass over the data.

The seven factors have 1,440 combinations, and the stay and event counts per combination are sufficient
statistics. Spark aggregates these counts, then Newton's method runs on the aggregate, whose size is independent
of the number of stays. Unlike ``pyspark.ml``, this also provides penalized standard errors and group effects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import ages, icd9, sql
from wardbook.models.marts import CATEGORY_COLUMN, OUTCOME_COLUMN, RISK_FLAGS
from wardbook.operators.reshape import create_local_table

FLAG_FACTORS = ("a1c_tested_flag", "medication_changed_flag", *RISK_FLAGS)
FACTORS = (*FLAG_FACTORS, "age_group", CATEGORY_COLUMN)

_MAX_ITERATIONS = 200
# Threshold for the squared Newton decrement, i.e. the squared step length measured in standard errors.
_CONVERGENCE_TOLERANCE = 1e-14


class Term(NamedTuple):
    """An indicator variable: 1 where ``factor`` equals ``level``, else 0. The intercept has no factor and is always 1."""

    name: str
    factor: str | None = None
    level: sql.Constant = None

    def condition(self) -> str:
        return f"{self.factor} = {sql.literal(self.level)}" if self.factor else "true"


# The Senior age group and the Other category are the reference levels.
TERMS = (
    Term("intercept"),
    *(Term(flag, flag, 1) for flag in FLAG_FACTORS),
    *(
        Term(f"age_group={group}", "age_group", group)
        for group in ages.GROUPS
        if group != "Senior"
    ),
    *(
        Term(f"category={name}", CATEGORY_COLUMN, name)
        for name in icd9.CATEGORY_NAMES
        if name != icd9.OTHER
    ),
)


@dataclass(frozen=True)
class FactorModel:
    """A fitted logistic model. If fitted with groups, ``effects`` maps each group to its log-odds offset."""

    terms: Sequence[Term]
    coefficients: np.ndarray
    std_errors: np.ndarray
    effects: Mapping[int, float] = field(default_factory=dict)

    def log_odds(self, factor: str | None = None) -> Column:
        """Return a fact row's log-odds excluding group effects, or only the contribution of ``factor`` if given."""
        contributions = (
            f"IF({term.condition()}, {coefficient!r}D, 0D)"
            for term, coefficient in zip(self.terms, self.coefficients.tolist())
            if factor in (None, term.factor)
        )
        return F.expr(" + ".join(contributions))

    def risk(self, effect: Column | float = 0.0) -> Column:
        """Return the predicted probability for a fact row, given its group's ``effect``."""
        return 1 / (1 + F.exp(-self.log_odds() - effect))

    def cell_log_odds(self, counts: pd.DataFrame) -> np.ndarray:
        """Return the log-odds for each row of the aggregated counts, excluding group effects."""
        return design(counts, self.terms) @ self.coefficients

    def summed_loss(self, counts: pd.DataFrame) -> float:
        """Return the total log loss (natural log) over all stays in the aggregated counts."""
        return _total_log_loss(counts, self.cell_log_odds(counts))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame for storage; see :meth:`from_table`."""
        rows = zip(
            (term.name for term in self.terms),
            self.coefficients.tolist(),
            self.std_errors.tolist(),
        )
        return create_local_table(
            spark, rows, "term string, coefficient double, std_error double"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> FactorModel:
        rows_by_term = {row.term: row for row in table.collect()}
        terms = [term for term in TERMS if term.name in rows_by_term]
        rows = [rows_by_term[term.name] for term in terms]
        return cls(
            terms,
            np.array([row.coefficient for row in rows]),
            np.array([row.std_error for row in rows]),
        )


def count_outcomes_by_factors(
    fact: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count ``stays`` and readmission ``events`` for each observed combination of factors and ``group_columns``."""
    return fact.groupBy(*group_columns, *FACTORS).agg(
        F.count("*").alias("stays"), F.sum(OUTCOME_COLUMN).alias("events")
    )


def collect_sorted_counts(counts_df: DataFrame) -> pd.DataFrame:
    """Collect aggregated counts to pandas and sort them, so the fit is independent of Spark partitioning."""
    counts = counts_df.toArrow().to_pandas()
    return counts.sort_values(list(counts.columns), ignore_index=True)


def design(counts: pd.DataFrame, terms: Sequence[Term] = TERMS) -> np.ndarray:
    """Build the design matrix, with one row per row of ``counts`` and one column per term."""
    columns = [
        counts[term.factor] == term.level if term.factor else np.ones(len(counts))
        for term in terms
    ]
    return np.column_stack(columns).astype(float)


def probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def fit(
    counts: pd.DataFrame,
    terms: Sequence[Term] = TERMS,
    penalty: float = 1.0,
    group: str | None = None,
    group_penalty: float = 1.0,
) -> FactorModel:
    """Minimize total log loss plus ``penalty`` times half the sum of squared coefficients, including the intercept.

    If ``group`` is given, also fit one effect per value of that column, L2-regularized by ``group_penalty``.
    """
    objective = _Objective(counts, terms, penalty, group, group_penalty)
    weights = np.zeros(len(objective.ridge))
    for _ in range(_MAX_ITERATIONS):
        gradient, hessian = objective.derivatives(weights)
        step = np.linalg.solve(hessian, gradient)
        has_converged = step @ gradient < _CONVERGENCE_TOLERANCE
        max_allowed_loss = objective.value(weights) * (1 + 1e-12)
        while objective.value(weights - step) > max_allowed_loss:
            step /= 2
        weights -= step
        if has_converged:
            coefficients, effects = np.split(weights, [len(terms)])
            std_errors = np.sqrt(
                np.diag(np.linalg.inv(objective.derivatives(weights)[1]))
            )[: len(terms)]
            return FactorModel(
                terms,
                coefficients,
                std_errors,
                dict(zip(objective.groups, effects.tolist())),
            )
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_ITERATIONS} steps"
    )


class _Objective:
    """Penalized log loss of aggregated counts as a function of ``weights`` (coefficients, then any group effects)."""

    def __init__(
        self,
        counts: pd.DataFrame,
        terms: Sequence[Term],
        penalty: float,
        group: str | None,
        group_penalty: float,
    ):
        self.cells = counts
        self.inputs = design(counts, terms)
        self.group_of_cell, self.groups = (
            pd.factorize(counts[group], sort=True) if group else (None, [])
        )
        self.ridge = np.repeat(
            [float(penalty), float(group_penalty)], [len(terms), len(self.groups)]
        )

    def value(self, weights: np.ndarray) -> float:
        return (
            _total_log_loss(self.cells, self._log_odds(weights))
            + self.ridge @ weights**2 / 2
        )

    def derivatives(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient and Hessian. Group terms use per-group sums instead of one-hot columns."""
        stays = self.cells["stays"].to_numpy(float)
        events = self.cells["events"].to_numpy(float)
        log_odds = self._log_odds(weights)
        # Compute the complement directly: 1 - risk loses precision when risk is near 1, which matters for large counts.
        risk = probability(log_odds)
        complement = probability(-log_odds)
        residuals = (stays - events) * risk - events * complement
        variances = stays * risk * complement
        weighted_inputs = self.inputs.T * variances
        cross_terms = np.array([self._per_group(row) for row in weighted_inputs])
        gradient = np.concatenate(
            [self.inputs.T @ residuals, self._per_group(residuals)]
        )
        hessian = np.block(
            [
                [weighted_inputs @ self.inputs, cross_terms],
                [cross_terms.T, np.diag(self._per_group(variances))],
            ]
        )
        return gradient + self.ridge * weights, hessian + np.diag(self.ridge)

    def _log_odds(self, weights: np.ndarray) -> np.ndarray:
        coefficients, effects = np.split(weights, [self.inputs.shape[1]])
        return self.inputs @ coefficients + (
            effects[self.group_of_cell] if len(effects) else 0.0
        )

    def _per_group(self, values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.group_of_cell, values) if len(self.groups) else np.zeros(0)
        )


def _total_log_loss(counts: pd.DataFrame, log_odds: np.ndarray) -> float:
    stays = counts["stays"].to_numpy(float)
    events = counts["events"].to_numpy(float)
    return float(
        events @ np.logaddexp(0.0, -log_odds)
        + (stays - events) @ np.logaddexp(0.0, log_odds)
    )
