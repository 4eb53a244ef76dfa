"""Tests for diagnosis, medication and risk factor reports. Expected results are hand-computed from the report rules."""

from __future__ import annotations

from tests.made_up import make_encounter

READMITTED = {"readmitted": "<30"}

# Encounter ID 1 has two conflicting rows.
STAYS = [
    make_encounter(1, diag_1="428", diag_2="428", insulin="Up", metformin=None),
    make_encounter(1, diag_1="250", insulin="Down", **READMITTED),
    make_encounter(2, diag_1="414", diag_2="428", **READMITTED),
    make_encounter(3, diag_1=None),
    make_encounter(None, insulin="Up"),
]


def test_encounter_counts_once_per_code_and_is_readmitted_if_any_row_is(report):
    assert report("any_position_diagnosis_counts", STAYS) == [
        ("250", "Diabetes", 1, 1, 1, 100),
        ("414", "Circulatory", 1, 1, 1, 100),
        ("428", "Circulatory", 2, 1, 2, 100),
    ]


def test_null_diagnosis_has_null_category_in_pattern(report):
    assert report("diagnosis_position_patterns", [*STAYS, make_encounter(4)]) == [
        ("Circulatory", "Circulatory", None, 2, 1, 50, 66.67),
        ("Circulatory", None, None, 1, 0, 0, 33.33),
        ("Diabetes", None, None, 1, 1, 100, 100),
        (None, None, None, 1, 0, 0, 100),
    ]


def test_category_share_includes_codes_outside_top_n(report):
    encounters = [
        make_encounter(code, diag_1=str(code), **READMITTED) for code in range(400, 412)
    ] + [make_encounter(1, diag_1="411")]
    actual = report("top_codes_per_category", encounters)
    assert [row[2] for row in actual] == ["411", *map(str, range(400, 409))]
    assert actual[0] == ("Circulatory", 1, "411", 2, 1, 50, 8.33)


def test_each_dose_status_is_compared_with_no_drug_baseline(report):
    assert [
        row[1:]
        for row in report("medication_outcomes", STAYS, "medication_name = 'insulin'")
    ] == [
        ("Down", 1, 1, 100, 25, 2),
        ("No", 2, 1, 50, 50, 1),
        ("Up", 1, 0, 0, 25, 0),
    ]


def test_conflicting_rows_count_as_both_dose_increase_and_decrease(report):
    assert report("encounter_medication_summary", STAYS) == [
        (1, "insulin+metformin", 2, 1, 1, 1),
        (2, "", 0, 0, 0, 0),
        (3, "", 0, 0, 0, 0),
    ]


def test_includes_every_category_and_drug_combination(report):
    actual = {row[:2]: row[2:] for row in report("medication_by_diagnosis", STAYS)}
    assert len(actual) == 207
    assert actual["Circulatory", "insulin"] == (2, 1, 1, 50)
    assert actual["Diabetes", "metformin"] == (1, 1, 0, 100)
    assert actual["Other", "insulin"] == (0, 0, 0, None)


def test_frequent_patterns_require_half_percent_min_support(report):
    encounters = [
        make_encounter(0, diag_2="414", insulin="Up", metformin=None, **READMITTED)
    ]
    encounters += [
        make_encounter(encounter_id, diag_1=None) for encounter_id in range(1, 200)
    ]
    assert report("frequent_treatment_patterns", encounters) == [
        ("drug:insulin", 1, 1, 1),
        ("drug:insulin+dx:Circulatory", 2, 1, 1),
        ("dx:Circulatory", 1, 1, 1),
    ]
    assert (
        report(
            "frequent_treatment_patterns",
            [*encounters, make_encounter(200, diag_1=None)],
        )
        == []
    )


def test_codes_cluster_transitively_at_lift_of_exactly_ten(report):
    pairs = (
        [("a", "b")] * 3 + [("b", "c")] * 3 + [("x", "y")] * 2 + [("428", None)] * 52
    )
    encounters = [
        make_encounter(encounter_id, diag_1=primary, diag_2=secondary)
        for encounter_id, (primary, secondary) in enumerate(pairs)
    ]
    assert report("comorbidity_clusters", encounters) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
    ]


def test_perfect_predictor_has_cramers_v_of_one(report):
    encounters = [
        make_encounter(1, race=None, **READMITTED),
        make_encounter(2),
        make_encounter(3),
        make_encounter(4, race="Other"),
    ]
    actual = report(
        "categorical_factor_screen", encounters, "factor IN ('race', 'gender')"
    )
    assert actual == [("gender", 1, None, None), ("race", 3, 4, 1)]


def test_auc_gives_ties_half_weight(report):
    encounters = [
        make_encounter(1, num_medications=count, **READMITTED) for count in (2, 3, None)
    ]
    encounters += [make_encounter(2, num_medications=count) for count in (1, 2)]
    assert report(
        "numeric_factor_screen",
        encounters,
        "factor IN ('num_medications', 'num_procedures')",
    ) == [
        ("num_medications", 4, 2.5, 1.5, 0.875, 0.7071),
        ("num_procedures", 5, 1, 1, 0.5, None),
    ]
