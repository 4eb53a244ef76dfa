"""Tests for dashboard tables and data diagnostics. Expected results are hand-computed from the report rules."""

from __future__ import annotations

from tests.made_up import HEADER, csv_line, make_encounter

STAYS = [
    make_encounter(
        1, 1, readmitted="<30", a1cresult=">8", med_change="Ch", time_in_hospital=8
    ),
    make_encounter(
        2, 1, readmitted="<30", race=None, time_in_hospital=7, admission_type_id=9
    ),
    make_encounter(
        3,
        None,
        readmitted=">30",
        time_in_hospital=None,
        number_diagnoses=8,
        admission_type_id=None,
    ),
]
CODE_LINES = [
    "admission_type_id,description",
    "1,Emergency",
    "1,Repeated",
    "2,Urgent",
    "x,No code",
]
CODE_LISTS = [
    {"line_no": line_no, "line_text": text}
    for line_no, text in enumerate(CODE_LINES, 1)
]


def test_readmission_kpis(report):
    assert report("readmission_kpis", STAYS) == [
        (3, 1, 2, 66.67, 100, 33.33, 33.33, 100, 33.33, 33.33, 7.5)
    ]


def test_drilldown_distinguishes_subtotals_from_null_values(report):
    actual = report("readmission_drilldown", STAYS, "grouped_by IN ('race', 'total')")
    assert [(row[0], *row[4:]) for row in actual] == [
        ("race", "Asian", 1, 2, 1, 50, 8),
        ("race", None, 1, 1, 1, 100, 7),
        ("total", None, 1, 3, 2, 66.67, 7.5),
    ]


def test_label_lookup_neither_adds_nor_drops_rows(report):
    actual = report("labeled_encounter_export", STAYS, ids_mapping=CODE_LISTS)
    assert [(row[0], row[35], *row[38:]) for row in actual] == [
        (1, "Emergency", "Repeat (2-5)", 1),
        (2, None, "Repeat (2-5)", 1),
        (3, None, None, 1),
    ]


def test_includes_unused_unmapped_and_null_codes(report):
    actual = report(
        "readmission_by_admission_context",
        STAYS,
        "section = 'admission_type'",
        ids_mapping=CODE_LISTS,
    )
    assert [row[1:] for row in actual] == [
        (1, True, "Emergency", 1, 1, 100),
        (2, True, "Urgent", 0, 0, None),
        (9, False, None, 1, 1, 100),
        (None, False, None, 1, 0, 0),
    ]


def test_a1c_groups_are_compared_with_untested_baseline(report):
    assert [row[1:] for row in report("a1c_testing_outcomes", STAYS)] == [
        ("high_changed", 1, 1, 100, 33.33, 2),
        ("not_tested", 2, 1, 50, 66.67, 1),
    ]


def test_percentiles_use_nearest_rank_and_value_at_iqr_fence_is_not_outlier(report):
    encounters = [
        make_encounter(1, time_in_hospital=days)
        for days in (1, 2, 3, 4, 5, 5, 6, 7, 13, 14, None)
    ]
    assert report("length_of_stay_percentiles", encounters) == [
        ("Circulatory", "Senior", 10, 3, 5, 7, 13, 14, 1)
    ]


def test_wilson_intervals_and_rate_ratios_to_age_group(report):
    assert [(row[0], *row[3:]) for row in report("demographic_disparities", STAYS)] == [
        ("Asian", 2, 1, 0.5, 0.0945, 0.9055, 0.6667, 0.75),
        (None, 1, 1, 1, 0.2065, 1, 0.6667, 1.5),
    ]


def test_reports_duplicate_ids_and_join_fanout(report):
    encounters = [
        make_encounter(1),
        make_encounter(1),
        make_encounter(2, 1, diag_1=None),
        make_encounter(2, 2, diag_1=None),
        make_encounter(3),
        make_encounter(None),
        make_encounter(None),
    ]
    assert report("duplicate_encounter_ids", encounters) == [
        (1, 2, 1, 1, 8),
        (2, 2, 2, 2, 4),
    ]


def test_unaccepted_values_include_wrong_case_and_empty_string_but_not_null(report):
    encounters = [
        make_encounter(5, gender="male"),
        make_encounter(4, gender="male", readmitted=None),
        make_encounter(None, glyburide_metformin=""),
    ]
    assert report("unaccepted_values", encounters) == [
        ("gender", "male", 2, 4),
        ("glyburide_metformin", "", 1, None),
    ]


def test_only_codes_without_valid_root_are_unparsable(report):
    codes = [("v10", ".5", "v10"), (" 428", "250.", "V"), ("E", "", "1234567890")]
    encounters = [
        make_encounter(encounter_id, diag_1=a, diag_2=b, diag_3=c)
        for encounter_id, (a, b, c) in enumerate(codes)
    ]
    assert report("unparsable_diagnosis_codes", encounters) == [
        ("", 1, 0, 2),
        (".5", 1, 0, 0),
        ("1234567890", 1, 0, 2),
        ("v10", 2, 1, 0),
    ]


def test_column_profile_breaks_mode_ties_lexicographically(report):
    encounters = [
        make_encounter(9, race="None"),
        make_encounter(10, race="None"),
        make_encounter(None, race=""),
    ]
    assert report(
        "column_profile",
        encounters,
        "column_name IN ('encounter_id', 'race', 'weight')",
    ) == [
        ("encounter_id", 1, 0, 2, "10", 1),
        ("race", 0, 2, 2, "None", 2),
        ("weight", 3, 0, 0, None, 0),
    ]


def test_reload_change_detection_ignores_drug_columns_and_duplicates(report):
    lines = [
        HEADER,
        *map(
            csv_line,
            [
                make_encounter(1, insulin="Up"),
                make_encounter(1),
                make_encounter(2, race="Other"),
                make_encounter(4),
            ],
        ),
    ]
    extract = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]
    assert report(
        "extract_reload_diff",
        [make_encounter(1), make_encounter(2), make_encounter(3)],
        encounter_csv=extract,
    ) == [
        (1, "unchanged", 1, 2),
        (2, "changed", 1, 1),
        (3, "dropped", 1, 0),
        (4, "added", 0, 1),
    ]
