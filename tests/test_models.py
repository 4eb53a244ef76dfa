"""Test boundary cases of the staging views and marts against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

from tests.compare import collect_sorted_rows
from tests.made_up import create_df, make_encounter
from wardbook.functions import rates
from wardbook.models import marts, staging
from wardbook.operators.reshape import create_local_table

# Expected type, root and category for each ICD-9 code.
CLASSIFIED_CODES = {
    "139": ("N", 139, "Other"),
    "140": ("N", 140, "Neoplasms"),
    "239.9": ("N", 239, "Neoplasms"),
    "250.": ("N", 250, "Diabetes"),
    " 428 .1": ("N", 428, "Circulatory"),
    "459": ("N", 459, "Circulatory"),
    "460": ("N", 460, "Respiratory"),
    "579": ("N", 579, "Digestive"),
    "630": ("N", 630, "Other"),
    "710": ("N", 710, "Musculoskeletal"),
    "788": ("N", 788, "Genitourinary"),
    "999": ("N", 999, "Injury"),
    "1000": ("N", 1000, "Other"),
    "008": ("N", 8, "Other"),
    "V57": ("V", None, "Other"),
    "E884": ("E", None, "Other"),
    "v10": ("N", None, "Other"),
    "428\n": ("N", None, "Other"),
    "0000000428": ("N", None, "Other"),
    "": ("N", None, "Other"),
}


def build_fact(spark, *encounters: dict):
    return marts.build_fact_from_raw(create_df(spark, list(encounters)))


def test_icd9_codes_are_classified_by_root(spark):
    encounters_df = staging.stg_encounters(
        create_df(
            spark,
            [make_encounter(1, diag_1=None, diag_3=code) for code in CLASSIFIED_CODES],
        )
    )
    actual = collect_sorted_rows(
        staging.INT_ICD9_GROUPED.over(staging.STG_DIAGNOSES.over(encounters_df))
    )
    assert actual == [
        (1, 3, code, 0, *CLASSIFIED_CODES[code]) for code in sorted(CLASSIFIED_CODES)
    ]


def test_age_brackets_require_exact_match(spark):
    brackets = [
        "[20-30)",
        "[30-40)",
        "[50-60)",
        "[60-70)",
        "[80-90)",
        " [80-90)",
        "[100-110)",
        None,
    ]
    raw_df = create_df(
        spark,
        [
            make_encounter(encounter_id, age=bracket)
            for encounter_id, bracket in enumerate(brackets)
        ],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            staging.INT_AGE_NUMERIC.over(staging.stg_encounters(raw_df))
        )
    ] == [
        (25, "Young"),
        (35, "Middle"),
        (55, "Middle"),
        (65, "Senior"),
        (85, "Elderly"),
        *[(None, "Unknown")] * 3,
    ]


def test_on_medication_flag_is_set_unless_status_is_exactly_no(spark):
    raw_df = create_df(
        spark,
        [
            make_encounter(
                None,
                insulin=None,
                metformin="no",
                acarbose="Down",
                glyburide_metformin="Up",
            )
        ],
    )
    medications_df = staging.STG_MEDICATIONS.over(raw_df)
    assert medications_df.count() == 23
    assert collect_sorted_rows(medications_df.filter("on_medication_flag = 1")) == [
        (None, "acarbose", "Down", 1, 1, -1),
        (None, "glyburide-metformin", "Up", 1, 1, 1),
        (None, "insulin", None, 1, 0, 0),
        (None, "metformin", "no", 1, 0, 0),
    ]


def test_flags_are_set_at_thresholds_and_zero_for_nulls(spark):
    fact_df = build_fact(
        spark,
        make_encounter(
            1,
            number_inpatient=0,
            time_in_hospital=7,
            number_diagnoses=7,
            a1cresult="None",
        ),
        make_encounter(
            2, number_inpatient=1, time_in_hospital=8, number_diagnoses=8, a1cresult=""
        ),
        make_encounter(
            3,
            number_inpatient=None,
            number_emergency=9,
            time_in_hospital=None,
            number_diagnoses=None,
        ),
        make_encounter(4, number_inpatient=2**31 - 1),
    )
    flags_df = fact_df.select(
        "encounter_id",
        "total_prior_year_encounters",
        *marts.RISK_FLAGS,
        "a1c_tested_flag",
    )
    assert collect_sorted_rows(flags_df) == [
        (1, 2, 0, 0, 0, 0),
        (2, 3, 1, 1, 1, 1),
        (3, None, 0, 0, 0, 0),
        (4, 2**31 + 1, 1, 0, 0, 0),
    ]


def test_duplicate_encounter_ids_are_preserved_without_fan_out(spark):
    fact_df = build_fact(
        spark,
        make_encounter(1),
        make_encounter(1),
        make_encounter(1, diag_1=None, diag_2="250", age="[0-10)"),
        make_encounter(None),
    )
    assert collect_sorted_rows(fact_df.select(marts.CATEGORY_COLUMN, "age_group")) == [
        *[("Circulatory", "Senior")] * 2,
        ("Other", "Young"),
    ]


def test_all_demographics_come_from_latest_encounter(spark):
    fact_df = build_fact(
        spark,
        *(make_encounter(1, 1), make_encounter(2, 1, race=None, gender="Male")),
        *(
            make_encounter(3, 2, race="Other", gender=None),
            make_encounter(3, 2, race=None),
            make_encounter(3, 2),
        ),
        make_encounter(4, None),
    )
    assert collect_sorted_rows(
        marts.dim_patient(fact_df).select(
            "patient_id", "race", "gender", "age_group", "total_encounters"
        )
    ) == [
        (1, None, "Male", "Senior", 2),
        (2, "Other", None, "Senior", 3),
        (None, None, None, None, 1),
    ]


def test_very_frequent_segment_starts_at_eleven_encounters(spark):
    fact_df = build_fact(
        spark,
        *(
            make_encounter(encounter_id, count)
            for count in (1, 2, 5, 6, 10, 11)
            for encounter_id in range(count)
        ),
    )
    assert collect_sorted_rows(
        marts.dim_patient(fact_df).select(
            "total_encounters", "patient_encounter_segment"
        )
    ) == [
        (1, "Single-encounter"),
        (2, "Repeat (2-5)"),
        (5, "Repeat (2-5)"),
        (6, "Frequent (6-10)"),
        (10, "Frequent (6-10)"),
        (11, "Very Frequent (10+)"),
    ]


def test_all_categories_appear_in_display_order(spark):
    fact_df = build_fact(
        spark,
        make_encounter(1, readmitted="<30", time_in_hospital=2),
        make_encounter(2),
        make_encounter(3, time_in_hospital=None),
    )
    actual = [tuple(row)[3:] for row in marts.dim_diagnosis_category(fact_df).collect()]
    empty_categories = [
        (display_order, 0, None, None, None) for display_order in range(2, 10)
    ]
    assert actual == [(1, 3, 1, Decimal("33.33"), Decimal("1.50")), *empty_categories]


def test_means_are_exact_and_round_half_away_from_zero(spark):
    expected = {
        (2_345, 1_000): Decimal("2.35"),
        (-2_345, 1_000): Decimal("-2.35"),
        (234_496, 100_000): Decimal("2.34"),
        (1_005, 1_000): Decimal("1.01"),
        (2_345 * 10**12 - 1, 10**15): Decimal("2.34"),
        (5, 0): None,
    }
    totals_df = create_local_table(spark, expected, "total bigint, size bigint")
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            totals_df.select("*", rates.exact_mean("total", "size"))
        )
    } == expected
