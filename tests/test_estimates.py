"""Check that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import collect_sorted_rows, run_sql
from wardbook.analytics import estimates, queries
from wardbook.functions.icd9 import CATEGORY_NAMES
from wardbook.models.marts import build_fact_from_raw
from wardbook.models.staging import stg_encounters

PATIENT_DIAGNOSES = """
    SELECT patient_id, icd9_code, diagnosis_category
    FROM (
        SELECT patient_id, unnest([diagnosis_1_icd9, diagnosis_2_icd9, diagnosis_3_icd9]) AS icd9_code
        FROM @stg_encounters
    )
    JOIN @diagnosis_codes USING (icd9_code)
    WHERE patient_id IS NOT NULL
"""


def test_distinct_patients(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(
            data_dir,
            f"""
            SELECT ['code', 'category', '', 'total'][1 + grouping(diagnosis_category, icd9_code)],
                diagnosis_category, icd9_code, count(*), count(DISTINCT patient_id)
            FROM ({PATIENT_DIAGNOSES}) GROUP BY ROLLUP (diagnosis_category, icd9_code)""",
        )
    }
    actual = collect_sorted_rows(queries.approx_distinct_patients(spark, data_dir))
    assert len(actual) == len(exact)
    for *group, diagnosis_count, patient_count in actual:
        assert diagnosis_count == exact[tuple(group)][0]
        assert patient_count == pytest.approx(exact[tuple(group)][1], rel=0.03, abs=3)


def test_cohort_overlap(spark, data_dir):
    cohorts = defaultdict(set)
    for patient_id, _, category in run_sql(data_dir, PATIENT_DIAGNOSES):
        cohorts[category].add(patient_id)
    actual = collect_sorted_rows(queries.approx_cohort_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == list(combinations(sorted(CATEGORY_NAMES), 2))
    for a, b, union_size, intersection_size in actual:
        tolerance = max(3, 0.03 * len(cohorts[a] | cohorts[b]))
        assert abs(union_size - len(cohorts[a] | cohorts[b])) <= tolerance
        assert abs(intersection_size - len(cohorts[a] & cohorts[b])) <= tolerance
        assert 0 <= intersection_size <= union_size


def test_cohort_overlap_beyond_sketch_size_and_with_empty_cohorts(spark):
    encounters_df = spark.range(300_000).select(
        F.col("id").alias("patient_id"),
        F.expr("IF(id < 200000, '428', NULL)").alias("diagnosis_1_icd9"),
        F.expr("IF(id >= 150000, '250', NULL)").alias("diagnosis_2_icd9"),
        F.lit(None).cast("string").alias("diagnosis_3_icd9"),
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.estimate_cohort_overlap(encounters_df))
    }
    assert actual["Circulatory", "Diabetes"] == pytest.approx(
        (300_000, 50_000), abs=9_000
    )
    assert actual["Circulatory", "Injury"] == pytest.approx((200_000, 0), rel=0.03)
    assert actual["Injury", "Other"] == (0, 0)


def test_lifetime_quantiles(spark, data_dir):
    totals = {
        (group, measure): values
        for measure in ("length_of_stay_days", "num_lab_procedures", "num_medications")
        for group, values in run_sql(
            data_dir,
            f"""
            SELECT age_group, list(total ORDER BY total)
            FROM (SELECT patient_id, sum({measure}) AS total FROM @fct_encounter GROUP BY ALL)
            JOIN @dim_patient USING (patient_id) WHERE total IS NOT NULL GROUP BY ALL""",
        )
    }
    actual = collect_sorted_rows(queries.approx_patient_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(totals)
    for group, measure, percentile, patient_count, estimate in actual:
        values = totals[group, measure]
        assert patient_count == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) <= (percentile + 0.5) * patient_count
        assert (
            100 * bisect_right(values, estimate) >= (percentile - 0.5) * patient_count
        )


@pytest.mark.parametrize("one_in", [20, 1_000])
def test_frequent_code_pairs(spark, data_dir, one_in):
    exact = {
        row[:2]: row[2]
        for row in run_sql(
            data_dir,
            """
            SELECT diag_1, diag_2, count(*) FROM diabetic_data
            WHERE encounter_id IS NOT NULL AND diag_1 IS NOT NULL AND diag_2 IS NOT NULL GROUP BY ALL""",
        )
    }
    total = sum(exact.values())
    encounters_df = stg_encounters(
        spark.read.parquet(f"{data_dir}/diabetic_data.parquet")
    ).repartition(5)
    actual = collect_sorted_rows(
        estimates.estimate_frequent_code_pairs(encounters_df, one_in)
    )
    assert {pair for pair, count in exact.items() if count * one_in >= total} <= {
        row[:2] for row in actual
    }
    for first_code, second_code, estimate, encounter_count in actual:
        assert encounter_count == total
        assert (
            0
            <= estimate - exact[first_code, second_code]
            <= total / one_in / 2
            <= exact[first_code, second_code]
        )


def test_bootstrap_matches_clustered_standard_error(spark, data_root):
    data_dir = data_root / "sf0.01"
    exact = {
        row[0]: row[1:]
        for row in run_sql(
            data_dir,
            """
            SELECT category, count(*), any_value(r), sqrt(sum(pow(k - r * n, 2))) / sum(n) FROM (
                SELECT primary_diagnosis_category AS category, count(*) AS n, sum(readmitted_30d_flag) AS k,
                    sum(k) OVER (PARTITION BY category) / sum(n) OVER (PARTITION BY category) AS r
                FROM @fct_encounter WHERE patient_id IS NOT NULL GROUP BY category, patient_id
            ) GROUP BY ALL""",
        )
    }
    actual = collect_sorted_rows(queries.bootstrap_rate_intervals(spark, str(data_dir)))
    assert len(actual) == len(exact)
    for category, patient_count, rate, std_error, ci_lower, ci_upper in actual:
        exact_patient_count, exact_rate, clustered_std_error = exact[category]
        assert (patient_count, rate) == (exact_patient_count, pytest.approx(exact_rate))
        assert std_error == pytest.approx(clustered_std_error, rel=0.2)
        assert (
            ci_lower <= rate <= ci_upper
            and 2 * clustered_std_error
            <= ci_upper - ci_lower
            <= 6 * clustered_std_error
        )


def test_bootstrap_resamples_patients_not_encounters(spark):
    encounters = [
        made_up.make_encounter(encounter_id, 1, readmitted="<30")
        for encounter_id in range(50)
    ] + [made_up.make_encounter(50, None)]
    actual = collect_sorted_rows(
        estimates.bootstrap_intervals(
            build_fact_from_raw(made_up.create_df(spark, encounters))
        )
    )
    assert actual == [("Circulatory", 1, 1.0, 0.0, 1.0, 1.0)]


def test_estimates_handle_empty_input(spark, tmp_path):
    data_dir = made_up.write_data_dir(tmp_path, {})
    assert {
        row[2:]
        for row in collect_sorted_rows(queries.approx_cohort_overlap(spark, data_dir))
    } == {(0, 0)}
    assert collect_sorted_rows(queries.approx_distinct_patients(spark, data_dir)) == [
        ("total", None, None, 0, 0)
    ]
    assert collect_sorted_rows(queries.approx_patient_quantiles(spark, data_dir)) == []
    assert (
        collect_sorted_rows(queries.approx_frequent_code_pairs(spark, data_dir)) == []
    )
    assert collect_sorted_rows(queries.bootstrap_rate_intervals(spark, data_dir)) == []
