"""Tests for report rules that need purpose-built input data, with expected values calculated by hand."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.made_up import (
    START,
    create_df,
    make_upsert_message,
    make_encounter,
    make_delete_message,
)
from wardbook.analytics import comorbidity, costs, providers, timing
from wardbook.models.marts import build_fact_from_raw
from wardbook.models.staging import stg_encounters
from wardbook.operators.reshape import create_local_table
from wardbook.risk import lace, monitoring


def test_only_hospitals_above_their_peers_are_penalized(spark):
    # Hospitals 1-4 have 50 encounters each and the same case mix. Hospital 5 is below the minimum volume; 6 has none.
    readmissions = {1: 10, 2: 20, 3: 21, 4: 40, 5: 5}
    feed = [
        make_upsert_message(
            100 * hospital_id + n,
            100 * hospital_id + n,
            hospital_id=hospital_id,
            readmitted="<30" if n < count else "NO",
        )
        for hospital_id, count in readmissions.items()
        for n in range(5 if hospital_id == 5 else 50)
    ]
    hospitals = create_df(
        spark,
        [
            {"hospital_id": hospital_id, "peer_group": None}
            for hospital_id in range(1, 7)
        ],
        "hospitals",
    )
    actual = providers.estimate_penalties(
        create_df(spark, feed, "encounter_feed"), hospitals
    )
    assert_same_rows(
        collect_sorted_rows(actual.drop("hospital_name", "peer_group")),
        [
            (1, 50, 1, 0, 0.0),
            (2, 50, 1, 0, 0.0),
            (3, 50, 1, 1, 0.5 / (50 * 96 / 205)),
            (4, 50, 1, 1, 0.03),
            (5, 5, 0, 0, 0.0),
            (6, 0, 0, 0, 0.0),
        ],
    )


def test_recent_discharges_are_right_censored(spark):
    def make_same_day_stay(
        encounter_id: int, patient_id: int, day: int, **overrides
    ) -> dict:
        timestamp = START + timedelta(days=day)
        return make_upsert_message(
            encounter_id,
            encounter_id,
            patient_id,
            admitted_at=timestamp,
            discharged_at=timestamp,
            **overrides,
        )

    died = {"discharge_disposition_id": 11}
    feed = [
        *(make_same_day_stay(1, 1, 0), make_same_day_stay(2, 1, 2, **died)),
        *(make_same_day_stay(3, 2, 4), make_same_day_stay(4, 2, 10, **died)),
        make_same_day_stay(5, 3, 7),
        make_same_day_stay(6, 4, 0),
    ]
    deleted = [make_same_day_stay(7, 5, 500), make_delete_message(8, 7)]
    superseded = {**make_same_day_stay(0, 4, 600), "encounter_id": 6}
    reversed_timestamps = {**make_same_day_stay(9, 6, 700), "discharged_at": START}

    def compute_curve(messages: list[dict], **options) -> list[tuple]:
        curve = timing.time_to_readmission(
            create_df(spark, messages, "encounter_feed"), **options
        )
        return collect_sorted_rows(curve.drop("primary_diagnosis_category"))

    expected = [
        (2, 1, 0, 4, 0.25),
        (3, 0, 1, 3, 0.25),
        (6, 1, 0, 2, 0.625),
        (10, 0, 1, 1, 0.625),
    ]
    assert (
        compute_curve(feed)
        == compute_curve([*feed, *deleted, superseded, reversed_timestamps])
        == expected
    )
    assert compute_curve(feed, as_of=START + timedelta(days=5)) == [
        (1, 0, 1, 3, 0.0),
        (2, 1, 0, 2, 0.5),
        (5, 0, 1, 1, 0.5),
    ]


def test_readmission_cost_is_attributed_once_to_latest_discharge(spark):
    def make_stay(
        encounter_id: int,
        hospital_id: int | None,
        admit_hour: float,
        discharge_hour: float,
    ) -> dict:
        timestamps = {
            "admitted_at": START + timedelta(hours=admit_hour),
            "discharged_at": START + timedelta(hours=discharge_hour),
        }
        return make_upsert_message(
            encounter_id, encounter_id, hospital_id=hospital_id, **timestamps
        )

    # Stays 1 and 2 share a discharge time, 3 starts exactly 720 hours later, 4 has no gap, and 5 just misses the window.
    feed = [
        make_stay(1, 1, -9, 0),
        make_stay(2, 2, -5, 0),
        make_stay(3, 1, 720, 900),
        make_stay(4, None, 900, 901),
    ]
    feed += [make_stay(5, 1, 1_621.001, 1_700), make_stay(6, None, 1_701, 1_702)]
    payments = [
        (1, 1, 100),
        (2, 3, 70),
        (2, 3, 70),
        (3, 3, -20),
        (4, 4, -5),
        (5, None, 9),
        (6, 6, 8),
        (7, 2, None),
    ]
    ledger = [
        {"payment_id": payment_id, "encounter_id": encounter_id, "amount_cents": cents}
        for payment_id, encounter_id, cents in payments
    ]
    actual = costs.readmission_costs(
        create_df(spark, feed, "encounter_feed"),
        create_df(spark, ledger, "stay_payments"),
    )
    assert collect_sorted_rows(actual.drop("primary_diagnosis_category")) == [
        (1, 3, 150, 1, 8, 0),
        (2, 1, 0, 1, 50, 50),
        (None, 2, 8, 0, 0, 0),
    ]


def test_code_pairs_are_exact_for_ids_with_hundreds_of_codes(spark):
    codes = [f"{number:03d}" for number in range(300)]
    encounters = [
        make_encounter(
            encounter_id,
            diag_1=code,
            readmitted=(
                "<30" if (encounter_id, code) in ((1, "007"), (3, "008")) else "NO"
            ),
        )
        for encounter_id in (1, 2, 3)
        for code in codes
    ]
    actual = comorbidity.find_code_pairs(
        stg_encounters(
            create_df(
                spark,
                [
                    *encounters,
                    make_encounter(1, diag_1="V1"),
                    make_encounter(4, diag_1=None),
                ],
            )
        )
    )
    assert collect_sorted_rows(actual) == [
        (*pair, 3, 3, 3, 1.0, 2) for pair in combinations(codes, 2)
    ]


def test_lace_points(spark):
    encounters = [
        make_encounter(1, time_in_hospital=14, number_emergency=9, diag_1="197"),
        make_encounter(
            2,
            time_in_hospital=6,
            number_emergency=0,
            admission_type_id=3,
            diag_2="428.1",
            diag_3="250",
        ),
        make_encounter(
            3,
            time_in_hospital=None,
            number_emergency=None,
            admission_type_id=None,
            diag_1="V57",
        ),
    ]
    actual = lace.lace_scores(stg_encounters(create_df(spark, encounters))).drop(
        "patient_id", "readmitted_30d_flag"
    )
    assert collect_sorted_rows(actual) == [
        (1, 7, 3, 5, 4, 19, "high"),
        (2, 4, 0, 3, 0, 7, "moderate"),
        (3, 0, 0, 0, 0, 0, "low"),
    ]


def test_calibration_accumulates_in_descending_risk_order(spark):
    scores = [(0.051, 0), (0.059, 1), (0.055, 0), (0.5, 1)]
    actual = monitoring.compute_calibration(
        create_local_table(spark, scores, "risk double, readmitted_30d_flag int")
    )
    assert collect_sorted_rows(actual) == [
        (5, 3, 1, pytest.approx(0.165), Decimal("33.33"), Decimal(100), Decimal(100)),
        (50, 1, 1, 0.5, Decimal(100), Decimal(25), Decimal(50)),
    ]


def test_drift_flags_only_shifted_feature(spark):
    baseline, recent = (
        build_fact_from_raw(
            create_df(spark, [make_encounter(1, time_in_hospital=days)] * 20)
        )
        for days in (1, 9)
    )
    drifted = monitoring.compute_feature_drift(baseline, recent).filter(
        "verdict <> 'stable'"
    )
    assert collect_sorted_rows(drifted.select("input", "verdict")) == [
        ("length_of_stay_days", "shifted")
    ]
