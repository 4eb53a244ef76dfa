"""Tests for patient history and patient reports, with expected values calculated by hand."""

from __future__ import annotations

from tests.made_up import make_encounter

READMITTED = {"readmitted": "<30"}


def test_history_resets_readmission_streak_and_excludes_conflicting_ids(report):
    encounters = [
        make_encounter(1, **READMITTED, a1cresult=">8", time_in_hospital=3),
        *[make_encounter(2, **READMITTED, time_in_hospital=None, diag_1="250")] * 2,
        make_encounter(3, a1cresult="Norm"),
        make_encounter(4, **READMITTED),
        make_encounter(4),
        make_encounter(5),
    ]
    assert report("patient_history_per_stay", encounters) == [
        (1, 1, 0, 0, 0, None, None, 0),
        (2, 1, 1, 1, 3, "Circulatory", ">8", 1),
        (3, 1, 2, 2, 3, "Diabetes", ">8", 2),
        (5, 1, 3, 2, 4, "Circulatory", "Norm", 0),
    ]


def test_transitions_are_per_patient_and_null_codes_never_match(report):
    encounters = [
        make_encounter(1, **READMITTED),
        make_encounter(2),
        make_encounter(3, diag_1="414"),
        make_encounter(4, diag_1=None),
        make_encounter(5, diag_1=None),
        make_encounter(6, 2),
    ]
    assert report("diagnosis_transitions", encounters) == [
        ("Circulatory", "Circulatory", 2, 1, 1, 66.67),
        ("Circulatory", "Other", 1, 0, 0, 33.33),
        ("Other", "Other", 1, 0, 0, 100),
    ]


def test_reverted_demographics_create_new_version(report):
    actual = report(
        "patient_demographic_history",
        [
            make_encounter(1),
            make_encounter(2, race=None),
            make_encounter(3, race="None"),
            make_encounter(4),
        ],
    )
    assert [(*row[1:3], *row[6:]) for row in actual] == [
        (1, "Asian", 1, 2, False, 1),
        (2, None, 2, 4, False, 2),
        (3, "Asian", 4, None, True, 1),
    ]


def test_index_encounter_is_first_encounter_patient_survived(report):
    discharges = [(1, 1, 13), (2, 1, None), (3, 1, 11), (4, 2, 20), (5, None, 1)]
    encounters = [
        make_encounter(
            encounter_id, patient_id, discharge_disposition_id=disposition_id
        )
        for encounter_id, patient_id, disposition_id in discharges
    ]
    assert report("index_encounter_cohort", encounters) == [
        (1, 2, "Senior", "Circulatory", 0, 0, 0, 1)
    ]


def test_medication_switches_treat_null_status_as_taken(report):
    encounters = [
        make_encounter(1),
        make_encounter(2, insulin="Up", **READMITTED),
        make_encounter(3, insulin=None),
        make_encounter(4),
        make_encounter(5),
        make_encounter(6, 2, insulin="Up"),
    ]
    assert [
        row[1:]
        for row in report(
            "medication_switches", encounters, "medication_name = 'insulin'"
        )
    ] == [
        ("continued", 1, 0, 0),
        ("never", 1, 0, 0),
        ("started", 1, 1, 100),
        ("stopped", 1, 0, 0),
    ]


def test_modal_demographics_break_ties_by_latest_encounter_then_smallest_value(report):
    encounters = [
        *(
            make_encounter(1, 1, race="A", age=None),
            make_encounter(2, 1, race="B", age=None),
        ),
        *(make_encounter(3, 2, race="b"), make_encounter(3, 2, race="B")),
        *(
            make_encounter(4, 3, race=None),
            make_encounter(5, 3, race=None),
            make_encounter(6, 3, gender="Male"),
        ),
    ]
    assert report("patient_modal_demographics", encounters) == [
        (1, 1, 2, "B", "Female", None, 2, 1, 1),
        (2, 3, 3, "B", "Female", "[60-70)", 2, 1, 1),
        (3, 4, 6, "Asian", "Female", "[60-70)", 1, 2, 1),
    ]


# Encounters and readmissions per patient: patient 1 has 4 and 1, patients 2 and 4 have 2 and 1, patient 3 has 1 and 0.
VOLUMES = [
    *(
        make_encounter(1, 1, **READMITTED),
        make_encounter(2, 1),
        make_encounter(3, 1),
        make_encounter(4, 1),
    ),
    *(
        make_encounter(5, 4, **READMITTED),
        make_encounter(6, 4),
        make_encounter(7, 2, **READMITTED),
        make_encounter(8, 2),
    ),
    *(make_encounter(9, 3, number_inpatient=0), make_encounter(10, None, **READMITTED)),
]


def test_segment_summary_aggregates_encounters_per_segment(report):
    assert report("patient_segment_summary", VOLUMES) == [
        ("Repeat (2-5)", "Senior", 3, 8, 3, 37.5, 100, 100),
        ("Single-encounter", "Senior", 1, 1, 0, 0, 0, 0),
    ]


def test_top_readmitted_patients_break_ties_by_encounter_count_then_id(report):
    actual = report("top_readmitted_patients", VOLUMES)
    assert [row[1:5] for row in actual] == [(1, 1, 1, 4), (2, 2, 1, 2), (3, 4, 1, 2)]


def test_four_patients_fall_into_four_percentiles(report):
    assert report("readmission_concentration", VOLUMES) == [
        (1, 1, 4, 1, 44.44, 33.33),
        (26, 1, 2, 1, 66.67, 66.67),
        (51, 1, 2, 1, 88.89, 100),
        (76, 1, 1, 0, 100, 100),
    ]
