"""Tests for provider comparisons and time-based reports, with expected values calculated by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.made_up import (
    START,
    make_upsert_message,
    make_encounter,
    make_delete_message,
)

READMITTED = {"readmitted": "<30"}


def test_specialty_rates_are_weighted_by_overall_case_mix(report):
    encounters = [
        make_encounter(1, medical_specialty="A", **READMITTED),
        make_encounter(2, medical_specialty="A", diag_1="250"),
        make_encounter(3),
        make_encounter(4),
    ]
    assert report("risk_adjusted_specialty_rates", encounters) == [
        ("A", 2, 1, 0.5, 1, 0.75),
        (None, 2, 0, 0, 0.75, 0),
    ]


def test_unknown_hospitals_count_in_benchmark_but_are_not_reported(report):
    feed = [
        make_upsert_message(1, 1, **READMITTED),
        *(
            make_upsert_message(n, n, hospital_id=hospital_id)
            for n, hospital_id in ((2, 2), (3, 77), (4, None))
        ),
    ]
    hospitals = [
        {"hospital_id": 1},
        {"hospital_id": 2},
        {"hospital_id": 3, "peer_group": "rural"},
    ]
    actual = report(
        "hospital_excess_readmissions", encounter_feed=feed, hospitals=hospitals
    )
    assert [(row[0], *row[3:]) for row in actual] == [
        (1, 1, 1, 0.25, 4, 2, True),
        (2, 1, 0, 0.25, 0, 2, False),
        (3, 0, 0, 0, None, None, False),
    ]


def test_trailing_year_window_counts_months_without_encounters(report):
    feed = [
        make_upsert_message(
            1, 1, discharged_at=datetime(2023, 1, 31, 23, 59), **READMITTED
        ),
        make_upsert_message(2, 2, discharged_at=datetime(2023, 12, 1)),
        make_upsert_message(3, 3, discharged_at=datetime(2024, 1, 1)),
    ]
    assert [
        row[1:] for row in report("hospital_monthly_trend", encounter_feed=feed)
    ] == [
        (date(2023, 1, 1), 1, 1, 100, 1, 1, 100),
        (date(2023, 12, 1), 1, 0, 0, 2, 1, 50),
        (date(2024, 1, 1), 1, 0, 0, 2, 0, 0),
    ]


def test_readmission_window_includes_exactly_720_hours_and_skips_overlaps(report):
    def make_same_day_stay(encounter_id: int, patient_id: int, **offset) -> dict:
        timestamp = START + timedelta(**offset)
        return make_upsert_message(
            encounter_id,
            encounter_id,
            patient_id,
            admitted_at=timestamp,
            discharged_at=timestamp,
        )

    feed = [
        make_upsert_message(1, 1, 1),
        make_same_day_stay(2, 1, hours=0),
        make_same_day_stay(4, 1, hours=720),
        make_same_day_stay(3, 1, hours=720),
    ]
    feed += [
        make_upsert_message(5, 5, 2, **READMITTED),
        make_same_day_stay(6, 2, hours=720, microseconds=1),
    ]
    assert report(
        "dated_readmissions", where="encounter_id IN (1, 3, 5)", encounter_feed=feed
    ) == [
        (1, 1, 3, 720, 1, 0),
        (3, 1, None, None, 0, 0),
        (5, 2, 6, 720, 0, 1),
    ]


def test_initial_january_counts_use_messages_sent_before_march(report):
    january = datetime(2023, 1, 15)
    cutoff = datetime(2023, 3, 1)
    feed = [
        make_upsert_message(
            1, 1, discharged_at=january, sent_at=cutoff - timedelta(microseconds=1)
        ),
        make_upsert_message(2, 1, discharged_at=datetime(2023, 2, 1), sent_at=cutoff),
        make_upsert_message(3, 2, discharged_at=january, sent_at=cutoff, **READMITTED),
        make_upsert_message(4, 3, discharged_at=january, sent_at=january),
        make_delete_message(5, 3, sent_at=datetime(2024, 1, 1)),
    ]
    assert report("restated_monthly_counts", encounter_feed=feed) == [
        (date(2023, 1, 1), 2, 0, 1, 1),
        (date(2023, 2, 1), 1, 0, 1, 0),
    ]
