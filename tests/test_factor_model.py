"""Compare the factor model with a brute-force reference fit on unaggregated rows and a dense design matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.compare import connect_duckdb, collect_sorted_rows
from wardbook import plain_sql
from wardbook.inputs import Inputs
from wardbook.risk import logistic, queries, validation

FLAGS = [
    "a1c_tested_flag",
    "medication_changed_flag",
    "high_utilizer_flag",
    "long_stay_flag",
    "complex_case_flag",
]
AGE_GROUPS = ["Young", "Middle", "Elderly", "Unknown"]
CATEGORIES = [
    "Circulatory",
    "Respiratory",
    "Digestive",
    "Diabetes",
    "Injury",
    "Musculoskeletal",
    "Genitourinary",
    "Neoplasms",
]
OUTCOME = "readmitted_30d_flag"


def load_fact_rows(data_dir, statement_name: str = "fct_encounter") -> pd.DataFrame:
    relation = connect_duckdb(data_dir).sql(plain_sql.load_statement(statement_name))
    fact_df = pd.DataFrame(relation.fetchall(), columns=relation.columns, dtype=object)
    return fact_df.astype(dict.fromkeys([*FLAGS, OUTCOME], float))


def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
    columns = {"intercept": np.ones(len(df)), **{flag: df[flag] for flag in FLAGS}}
    columns |= {f"age_group={group}": df["age_group"] == group for group in AGE_GROUPS}
    columns |= {
        f"category={name}": df["primary_diagnosis_category"] == name
        for name in CATEGORIES
    }
    return pd.DataFrame(columns, index=df.index, dtype=float)


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_reference_model(
    features: pd.DataFrame, outcome: pd.Series, penalty=1.0
) -> tuple[np.ndarray, np.ndarray]:
    x = features.to_numpy()
    ridge = np.diag(np.ones(features.shape[1]) * penalty)
    coefficients = np.zeros(x.shape[1])
    for _ in range(25):
        risk = sigmoid(x @ coefficients)
        hessian = (x.T * risk * (1 - risk)) @ x + ridge
        coefficients -= np.linalg.solve(
            hessian, x.T @ (risk - outcome.to_numpy()) + ridge @ coefficients
        )
    return coefficients, np.sqrt(np.diag(np.linalg.inv(hessian)))


def assert_close(result_df, expected: list[tuple], keys: int = 1) -> None:
    actual = collect_sorted_rows(result_df)
    assert len(actual) == len(expected)
    expected_by_key = {row[:keys]: row[keys:] for row in expected}
    for row in actual:
        expected_values = [
            None if value is None else pytest.approx(value, rel=1e-8)
            for value in expected_by_key[row[:keys]]
        ]
        assert list(row[keys:]) == expected_values, row


def test_odds_ratios(spark, data_dir):
    fact_df = load_fact_rows(data_dir)
    features = build_design_matrix(fact_df)
    coefficients, std_errors = fit_reference_model(features, fact_df[OUTCOME])
    expected = list(
        zip(features.columns, features.sum(), np.exp(coefficients), std_errors)
    )
    assert_close(queries.readmission_odds_ratios(spark, data_dir), expected)


def test_explanations_are_shapley_values(spark, data_dir):
    fact_df = load_fact_rows(data_dir)
    features = build_design_matrix(fact_df)
    coefficients, _ = fit_reference_model(features, fact_df[OUTCOME])
    contributions = (features - features.mean()) * coefficients
    expected = np.column_stack(
        [
            sigmoid(features @ coefficients),
            np.full(len(fact_df), np.exp((features @ coefficients).mean())),
            np.exp(contributions[FLAGS]),
            np.exp(contributions.filter(like="age_group=").sum(axis=1)),
            np.exp(contributions.filter(like="category=").sum(axis=1)),
        ]
    )
    actual_df = (
        queries.risk_explanations(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["encounter_id", "risk"])
    )
    order = np.lexsort([expected[:, 0], fact_df["encounter_id"].to_numpy("int64")])
    assert (
        actual_df["encounter_id"].tolist()
        == fact_df["encounter_id"].iloc[order].tolist()
    )
    np.testing.assert_allclose(actual_df.iloc[:, 1:], expected[order], rtol=1e-8)
    np.testing.assert_allclose(
        actual_df.iloc[:, 2:].prod(axis=1), actual_df["risk"] / (1 - actual_df["risk"])
    )


def test_a1c_testing_effect(spark, data_dir):
    fact_df = load_fact_rows(data_dir)
    features = build_design_matrix(fact_df).drop(columns=FLAGS[:2])
    propensity = sigmoid(
        features @ fit_reference_model(features, fact_df["a1c_tested_flag"])[0]
    )
    fact_df["weight"] = 1 / propensity.where(
        fact_df["a1c_tested_flag"] == 1, 1 - propensity
    )
    expected = []
    for category, group in [
        *fact_df.groupby("primary_diagnosis_category"),
        ("All", fact_df),
    ]:
        arms = [group[group["a1c_tested_flag"] == flag] for flag in (1, 0)]
        tested_rate, untested_rate = (
            np.average(arm[OUTCOME], weights=arm["weight"]) if len(arm) else None
            for arm in arms
        )
        risk_ratio = (
            tested_rate / untested_rate
            if tested_rate is not None and untested_rate
            else None
        )
        expected.append(
            (category, *map(len, arms), tested_rate, untested_rate, risk_ratio)
        )
    assert_close(queries.a1c_testing_effect(spark, data_dir), expected)


def test_standardized_hospital_rates(spark, data_dir):
    hospital_ids = [
        row[0]
        for row in connect_duckdb(data_dir)
        .sql("SELECT hospital_id FROM hospitals")
        .fetchall()
    ]
    fact_df = load_fact_rows(data_dir, "stream_fact_upsert")
    fact_df = fact_df[fact_df["hospital_id"].isin(hospital_ids)].copy()
    case_mix = build_design_matrix(fact_df)
    hospital_dummies = pd.get_dummies(fact_df["hospital_id"], dtype=float)
    features = pd.concat([case_mix, hospital_dummies], axis=1)
    coefficients, _ = fit_reference_model(
        features,
        fact_df[OUTCOME],
        np.array([1.0] * 18 + [20.0] * hospital_dummies.shape[1]),
    )
    fact_df["predicted"], fact_df["expected"] = sigmoid(
        features @ coefficients
    ), sigmoid(case_mix @ coefficients[:18])
    expected = [
        (
            hospital_id,
            len(group),
            group[OUTCOME].sum(),
            group["predicted"].sum(),
            group["expected"].sum(),
            group["predicted"].sum()
            / group["expected"].sum()
            * fact_df[OUTCOME].mean(),
        )
        for hospital_id, group in fact_df.groupby("hospital_id")
    ]
    assert_close(queries.hospital_standardized_rates(spark, data_dir), expected)


def test_subgroup_audit(spark, data_dir):
    fact_df = load_fact_rows(data_dir).dropna(subset="patient_id")
    train_df = fact_df[fact_df["patient_id"] % 5 != 0]
    holdout_df = fact_df[fact_df["patient_id"] % 5 == 0].copy()
    holdout_df["risk"] = sigmoid(
        build_design_matrix(holdout_df)
        @ fit_reference_model(build_design_matrix(train_df), train_df[OUTCOME])[0]
    ).round(13)
    groups = [("all", None, holdout_df)] + [
        (
            attribute,
            value,
            holdout_df[[row_value == value for row_value in holdout_df[attribute]]],
        )
        for attribute in ("race", "gender", "age_group")
        for value in set(holdout_df[attribute])
    ]
    expected = []
    for attribute, value, group in groups:
        positive_scores, negative_scores = (
            group["risk"][group[OUTCOME] == flag].to_numpy() for flag in (1, 0)
        )
        has_enough_samples = min(len(positive_scores), len(negative_scores)) >= 100
        auc = (
            (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
            if has_enough_samples
            else None
        )
        brier = ((group["risk"] - group[OUTCOME]) ** 2).mean()
        expected.append(
            (
                attribute,
                value,
                len(group),
                len(positive_scores),
                group["risk"].sum(),
                brier,
                auc,
            )
        )
    assert_close(queries.model_subgroup_audit(spark, data_dir), expected, keys=2)


def test_cross_validation_stores_best_model(spark, data_dir):
    fact_df = load_fact_rows(data_dir).dropna(subset="patient_id")
    expected, loss_by_penalty = [], {}
    for penalty in (1, 30, 1_000):
        folds = []
        for fold, test_df in fact_df.groupby(fact_df["patient_id"] % 5):
            train_df = fact_df.drop(test_df.index)
            risk = sigmoid(
                build_design_matrix(test_df)
                @ fit_reference_model(
                    build_design_matrix(train_df), train_df[OUTCOME], penalty
                )[0]
            )
            loss = -np.log(risk.where(test_df[OUTCOME] == 1, 1 - risk)).mean()
            folds.append((penalty, fold, len(train_df), len(test_df), loss))
        loss_by_penalty[penalty] = sum(fold[3] * fold[4] for fold in folds) / len(
            fact_df
        )
        expected += [(*fold, loss_by_penalty[penalty]) for fold in folds]
    assert_close(queries.model_cross_validation(spark, data_dir), expected, keys=2)

    stored_model = logistic.FactorModel.from_table(
        spark.table("analytics.readmission_model")
    )
    best_coefficients, _ = fit_reference_model(
        build_design_matrix(fact_df),
        fact_df[OUTCOME],
        min(loss_by_penalty, key=loss_by_penalty.get),
    )
    np.testing.assert_allclose(stored_model.coefficients, best_coefficients, atol=1e-9)


def test_term_without_observations_has_no_effect(spark, tmp_path):
    data_dir = made_up.write_data_dir(
        tmp_path, {"diabetic_data": [made_up.make_encounter(1, 5, readmitted="<30")]}
    )
    terms = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.readmission_odds_ratios(spark, data_dir))
    }
    assert terms["category=Injury"] == (0, 1.0, 1.0)
    assert terms["intercept"][1] > 1
    fold_losses = collect_sorted_rows(
        validation.cross_validate(Inputs(spark, data_dir).fact, [1]).losses
    )
    assert fold_losses == [
        (1, 0, 0, 1, pytest.approx(np.log(2)), pytest.approx(np.log(2)))
    ]


@pytest.mark.parametrize("scale", [1, 10**4, 10**10])
def test_fit_converges_with_large_counts_and_separable_data(scale):
    counts = {"stays": [100 * scale, 50 * scale], "events": [10 * scale, 50 * scale]}
    cells = pd.DataFrame({"long_stay_flag": [0, 1], **counts})
    model = logistic.fit(
        cells,
        [term for term in logistic.TERMS if term.factor in (None, "long_stay_flag")],
    )
    features = logistic.design(cells, model.terms)
    residuals = (
        cells["stays"] * logistic.probability(model.cell_log_odds(cells))
        - cells["events"]
    )
    gradient = features.T @ residuals + model.coefficients
    np.testing.assert_allclose(gradient * model.std_errors, 0, atol=1e-3)
