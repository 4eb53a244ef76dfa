"""Test the Spark ML models for holdout accuracy, absence of data leakage, and exact explanations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import collect_sorted_rows, run_sql
from wardbook.inputs import Inputs
from wardbook.models.marts import dim_patient, build_fact_from_raw
from wardbook.risk import bands, clustering, prediction, queries
from wardbook.streaming.queries import stream_risk_scores


def auc(scores, outcomes) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    outcomes = np.array(outcomes)
    positives = outcomes.sum()
    return (ranks @ outcomes - positives * (positives + 1) / 2) / (
        positives * (len(outcomes) - positives)
    )


def assert_predictive(actual: list[tuple], baseline_rows: list[tuple]) -> None:
    """Assert that risk scores beat the baseline AUC and are calibrated on average.

    Rows in ``actual`` end with outcome and risk; ``baseline_rows`` has the same rows with prior admissions
    in place of the risk.
    """
    baseline = {row[:-1]: row[-1] for row in baseline_rows}
    assert sorted(row[:-1] for row in actual) == sorted(baseline)
    outcomes = [row[-2] for row in actual]
    risks = [row[-1] for row in actual]
    assert all(0 <= risk <= 1 for risk in risks)
    assert (
        auc(risks, outcomes)
        >= auc([baseline[row[:-1]] for row in actual], outcomes) + 0.01
    )
    assert np.mean(risks) == pytest.approx(np.mean(outcomes), abs=0.03)


def test_encounter_risks_beat_prior_admissions_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_predictive(
        collect_sorted_rows(queries.readmission_risk_scores(spark, data_dir)),
        run_sql(
            data_dir,
            """
        SELECT encounter_id, patient_id, readmitted_30d_flag, coalesce(num_inpatient_prior_year, 0)
        FROM @fct_encounter(settled_rows) WHERE patient_id % 5 = 0""",
        ),
    )


def test_patient_risks_beat_prior_admissions_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_predictive(
        collect_sorted_rows(queries.patient_readmission_risk(spark, data_dir)),
        run_sql(
            data_dir,
            """
        SELECT patient_id, min(encounter_id), max(readmitted_30d_flag),
            arg_min(coalesce(num_inpatient_prior_year, 0), encounter_id)
        FROM @fct_encounter(settled_rows) WHERE patient_id % 5 = 0 GROUP BY ALL""",
        ),
    )


def test_streaming_risks_beat_prior_admissions_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_predictive(
        collect_sorted_rows(stream_risk_scores(spark, data_dir)),
        run_sql(
            data_dir,
            """
        SELECT message_id, encounter_id, if(readmitted = '<30', 1, 0), coalesce(number_inpatient, 0)
        FROM @stay_reports""",
        ),
    )


def test_holdout_labels_do_not_leak_into_risk_scores(spark, messy_dir, tmp_path):
    raw = Inputs(spark, messy_dir).raw.dropDuplicates(["encounter_id"]).toArrow()
    raw = spark.createDataFrame(raw)
    relabeled_df = raw.withColumn(
        "readmitted", F.expr("IF(patient_nbr % 5 = 0, '<30', readmitted)")
    )
    original_scores, relabeled_scores = (
        {
            row[0]: row[-1]
            for row in collect_sorted_rows(
                prediction.predict_stay_risks(df, str(tmp_path / name))
            )
        }
        for name, df in (("first", raw), ("second", relabeled_df))
    )
    assert original_scores and relabeled_scores == pytest.approx(
        original_scores, abs=1e-6
    )


def test_scores_all_holdout_patients_in_messy_data(spark, messy_dir):
    actual = collect_sorted_rows(queries.patient_readmission_risk(spark, messy_dir))
    assert all(0 < row[-1] < 1 for row in actual)
    assert [row[:-1] for row in actual] == run_sql(
        messy_dir,
        """
        SELECT patient_id, min(encounter_id), max(readmitted_30d_flag)
        FROM @fct_encounter(settled_rows) WHERE patient_id % 5 = 0 GROUP BY ALL ORDER BY ALL""",
    )


def test_calibration_covers_all_holdout_encounters_in_messy_data(spark, messy_dir):
    actual_df = queries.risk_calibration(spark, messy_dir).toArrow().to_pandas()
    assert [
        (actual_df["total_encounters"].sum(), actual_df["total_readmissions_30d"].sum())
    ] == run_sql(
        messy_dir,
        """
        SELECT count(*), sum(readmitted_30d_flag) FROM @fct_encounter(settled_rows) WHERE patient_id % 5 = 0""",
    )


def test_band_hashing_has_no_collisions(spark):
    all_bands_df = bands.build_training_examples(
        build_fact_from_raw(made_up.create_df(spark, [])), "readmitted_30d_flag"
    )
    encoded = prediction.create_band_hasher().transform(all_bands_df).collect()
    feature_indices = {index for row in encoded for index in row.features.indices}
    assert len(feature_indices) == sum(feature.band_count for feature in bands.FEATURES)


def test_saved_model_scores_nulls_and_unseen_values(spark, tmp_path):
    readmitted = made_up.make_encounter(1, readmitted="<30", number_inpatient=5)
    not_readmitted = made_up.make_encounter(2, number_inpatient=0)
    train_rows = [readmitted] * 50 + [not_readmitted] * 150
    prediction.train(
        build_fact_from_raw(made_up.create_df(spark, train_rows)), "readmitted_30d_flag"
    ).save(str(tmp_path / "model"))
    edge_case_rows = [
        {**dict.fromkeys(made_up.make_encounter(0)), "encounter_id": 1},
        made_up.make_encounter(
            2,
            medical_specialty="never seen",
            number_inpatient=2**31 - 1,
            num_medications=-(2**31),
        ),
    ]
    scored_df = prediction.score(
        prediction.load(str(tmp_path / "model")),
        build_fact_from_raw(made_up.create_df(spark, edge_case_rows)),
    )
    (_, null_input_risk), (_, high_utilizer_risk) = collect_sorted_rows(
        scored_df.select("encounter_id", "risk")
    )
    assert 0 < null_input_risk < 0.25 < high_utilizer_risk <= 1


def test_clustering_reaches_good_local_optimum(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    measures = ", ".join(f"{name}::DOUBLE" for name in clustering.MEASURES)
    patients_df = pd.DataFrame(
        run_sql(data_dir, f"SELECT patient_id, {measures} FROM @dim_patient")
    )
    patients_df = patients_df.dropna().set_index(0).sort_index()
    actual_df = (
        queries.patient_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("patient_id")
    )
    assert actual_df["patient_id"].tolist() == patients_df.index.tolist()

    points = ((patients_df - patients_df.mean()) / patients_df.std(ddof=0)).to_numpy()
    labels = actual_df["cluster_no"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual_df["distance"], distances[np.arange(len(points)), labels], atol=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (actual_df["distance"] ** 2).sum() <= 0.65 * (points**2).sum()


def test_clustering_handles_few_points_with_constant_and_missing_measures(spark):
    encounters = [
        made_up.make_encounter(n, n, time_in_hospital=days)
        for n, days in enumerate([1, 1, 9, None])
    ]
    encounters.append(made_up.make_encounter(9, None))
    actual = collect_sorted_rows(
        clustering.cluster_by_utilization(
            dim_patient(build_fact_from_raw(made_up.create_df(spark, encounters)))
        )
    )
    assert [(patient_id, distance) for patient_id, _, distance in actual] == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    ]
    assert actual[0][1] == actual[1][1] != actual[2][1]
