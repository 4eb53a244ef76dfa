"""Tests for warehouse builds, data tests and refreshes, covering published tables and failure recovery."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import (
    HEADER,
    csv_line,
    create_df,
    make_upsert_message,
    make_encounter,
    make_delete_message,
    write_lines,
)
from tests.stops import stopped_after_commits
from tests.test_query_plans import get_query_plan
from wardbook.models.marts import DIM_DIAGNOSIS_CATEGORY, DIM_PATIENT, FCT_ENCOUNTER
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans import audit, build, dictionary, end_to_end, refresh
from wardbook.quality import checks, suite
from wardbook.quality.queries import mart_checks, mart_reconciliation
from wardbook.storage.versions import MissingTableError, VersionedFolder
from wardbook.storage.warehouse import Relation, Warehouse

MARTS = (FCT_ENCOUNTER, DIM_PATIENT, DIM_DIAGNOSIS_CATEGORY)
LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.wardbook.broadcastBytes": "200",
}

STAYS = [
    make_encounter(1, 1),
    make_encounter(2, 1, race="Other", number_inpatient=9, readmitted="<30"),
    make_encounter(3, 2),
    make_encounter(3, 2),
    make_encounter(4, 3, gender="?"),
    make_encounter(5, None),
    make_encounter(None, 4),
]
# The feed reassigns an encounter to a new patient, deletes a duplicated id and an unknown id, and inserts an encounter.
FEED = [
    make_upsert_message(2, 2, 7),
    make_upsert_message(1, 2, 1),
    make_delete_message(3, 3),
    make_delete_message(4, 99),
    make_upsert_message(5, 6, None, diag_1="250"),
    make_upsert_message(6, None, 3),
]


@pytest.fixture
def loaded(warehouse) -> Warehouse:
    warehouse.replace(RAW_ENCOUNTERS, create_df(warehouse.spark, STAYS).coalesce(2))
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open a new Warehouse on the same root to simulate a job restart."""
    return Warehouse(warehouse.spark, warehouse.root)


def collect_tables(warehouse: Warehouse, *tables: Relation) -> list[list[tuple]]:
    return [
        collect_sorted_rows(warehouse.stored_version(table).rows) for table in tables
    ]


def test_views_reflect_raw_changes_and_marts_require_rebuild(spark, loaded):
    build.build(loaded)
    assert spark.catalog.getTable("staging.int_icd9_grouped").tableType == "VIEW"
    assert (
        spark.catalog.getTable("analytics.dim_patient").description
        == DIM_PATIENT.description
    )

    loaded.replace(RAW_ENCOUNTERS, create_df(spark, [make_encounter(8)]))
    assert collect_sorted_rows(
        spark.sql("SELECT encounter_id FROM staging.int_icd9_grouped")
    ) == [(8,)]
    assert spark.table("analytics.fct_encounter").count() == 6
    reconciliation = audit.reconcile(loaded).select(
        "model_name", "mismatched_keys", "passed"
    )
    assert collect_sorted_rows(reconciliation.filter("NOT passed")) == [
        ("fct_encounter", 6, False)
    ]

    build.build_marts(loaded)
    assert spark.table("analytics.fct_encounter").count() == 1
    superseded = [Path(folder).parent.name for folder in loaded.superseded_folders()]
    assert superseded == [
        "dim_diagnosis_category",
        "dim_patient",
        "fct_encounter",
        "diabetic_data",
    ]


def test_schema_names_are_trimmed_or_fall_back_to_default(spark, loaded):
    custom_warehouse = Warehouse(
        spark,
        loaded.root,
        {"marts": "  dashboards ", "staging": None},
        default_schema="sandbox",
    )
    inventory = build.inventory(custom_warehouse, build.build(custom_warehouse))
    schema_assignments = {
        (row.materialization, row.schema_name) for row in inventory.collect()
    }
    assert schema_assignments == {("table", "dashboards"), ("view", "sandbox")}
    assert (
        spark.table("dashboards.fct_encounter").count()
        == spark.table("sandbox.stg_encounters").count()
        == 6
    )


def test_table_not_owned_by_warehouse_is_not_overwritten(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA theirs LOCATION '{tmp_path / 'theirs'}'")
    spark.range(3).write.saveAsTable("theirs.diabetic_data")
    with pytest.raises(RuntimeError, match="someone else"):
        Warehouse(spark, str(tmp_path / "ours"), {"raw": "theirs"}).replace(
            RAW_ENCOUNTERS, create_df(spark, STAYS)
        )
    assert spark.table("theirs.diabetic_data").count() == 3


def test_build_requires_raw_table_and_strict_mode_rejects_malformed_codes(
    spark, warehouse
):
    with pytest.raises(MissingTableError):
        build.build(warehouse)
    warehouse.replace(
        RAW_ENCOUNTERS, create_df(spark, [make_encounter(1, diag_2="25O.1")])
    )
    with pytest.raises(build.MalformedCodeError, match="25O.1"):
        build.build(warehouse, strict_codes=True)
    assert not warehouse.exists(FCT_ENCOUNTER)


def test_interrupted_build_preserves_existing_marts(spark, loaded):
    build.build_marts(loaded)
    before = collect_tables(loaded, *MARTS)
    loaded.replace(RAW_ENCOUNTERS, create_df(spark, [make_encounter(8)]))
    with stopped_after_commits(0):
        build.build_marts(loaded)
    assert collect_tables(reopen_warehouse(loaded), *MARTS) == before
    assert collect_sorted_rows(spark.table("analytics.fct_encounter")) == before[0]


def test_data_test_failures_are_persisted_before_raising(loaded):
    with pytest.raises(checks.DataTestError, match="3 of 5 data tests failed"):
        audit.run_data_tests(loaded, {}, suite.SOURCE_CHECKS, raise_on_failure=True)
    failed = (
        loaded.read(audit.CHECK_RESULTS)
        .filter("NOT passed")
        .select("column_name", "check_name", "failures")
    )
    assert collect_sorted_rows(failed) == [
        ("encounter_id", "not_null", 1),
        ("encounter_id", "unique", 1),
        ("patient_nbr", "not_null", 1),
    ]


def test_quarantine_preserves_all_rows(loaded):
    quarantined = audit.quarantine(loaded)
    assert collect_sorted_rows(quarantined.select("encounter_id", "reasons")) == [
        (3, "repeated_encounter_id"),
        (3, "repeated_encounter_id"),
        (4, "bad_gender"),
        (5, "missing_patient"),
        (None, "missing_encounter_id"),
    ]
    combined = quarantined.drop("reasons").unionByName(loaded.read(audit.CLEAN_ROWS))
    assert collect_sorted_rows(combined) == collect_sorted_rows(
        loaded.read(RAW_ENCOUNTERS)
    )


@pytest.mark.parametrize("commits", [0, 1])
def test_merge_is_atomic_and_idempotent(spark, loaded, commits):
    feed = create_df(spark, FEED, "encounter_feed")
    before = collect_tables(loaded, RAW_ENCOUNTERS)
    with stopped_after_commits(commits):
        refresh.merge_feed(loaded, feed)
    assert collect_tables(reopen_warehouse(loaded), RAW_ENCOUNTERS) == before

    assert collect_sorted_rows(
        refresh.merge_feed(loaded, feed).select("encounter_id", "patient_nbr", "origin")
    ) == [
        (1, 1, "kept"),
        (2, 7, "updated"),
        (4, 3, "kept"),
        (5, None, "kept"),
        (6, None, "inserted"),
        (None, 4, "kept"),
    ]
    merged = collect_tables(loaded, RAW_ENCOUNTERS)
    refresh.merge_feed(loaded, feed)
    assert collect_tables(loaded, RAW_ENCOUNTERS) == merged


@pytest.mark.parametrize("commits", [1, 3, 4, 5])
def test_retrying_interrupted_refresh_matches_full_build(spark, loaded, commits):
    feed = create_df(spark, FEED, "encounter_feed")
    build.build_marts(loaded)
    with stopped_after_commits(commits):
        refresh.refresh_marts(loaded, feed)
    patients = refresh.refresh_marts(reopen_warehouse(loaded), feed)
    assert collect_sorted_rows(patients.select("patient_id")) == [
        (1,),
        (3,),
        (7,),
        (None,),
    ]
    refreshed = collect_tables(loaded, *MARTS)

    refresh.merge_feed(loaded, feed)
    build.build_marts(loaded)
    assert refreshed == collect_tables(loaded, *MARTS)


def test_large_refresh_shuffles_feed_once_without_shuffling_stored_fact(
    spark, loaded, with_settings, monkeypatch
):
    build.build_marts(loaded)
    original_write = VersionedFolder.write
    shuffle_counts = []

    def write_and_count_shuffles(folder, df, *args):
        if folder.path.endswith(FCT_ENCOUNTER.name):
            shuffle_counts.append(len(re.findall(r"\bExchange ", get_query_plan(df))))
        return original_write(folder, df, *args)

    monkeypatch.setattr(VersionedFolder, "write", write_and_count_shuffles)
    with_settings(LOW_BROADCAST_THRESHOLD_CONF)
    patients = refresh.refresh_marts(loaded, create_df(spark, FEED, "encounter_feed"))
    assert collect_sorted_rows(
        patients.select("patient_id", "total_encounters", "touched")
    ) == [
        (1, 1, True),
        (3, 1, False),
        (7, 1, True),
        (None, 2, True),
    ]
    assert shuffle_counts == [0, 1]


@pytest.mark.parametrize("attached", [False, True])
def test_large_merge_labels_row_origin_without_shuffle(
    spark, warehouse, with_settings, tmp_path, attached
):
    if attached:
        create_df(spark, STAYS).write.parquet(path := str(tmp_path / "elsewhere"))
        warehouse.attach(RAW_ENCOUNTERS, path, spark.read.parquet(path))
    else:
        warehouse.replace(RAW_ENCOUNTERS, create_df(spark, STAYS))
    with_settings(LOW_BROADCAST_THRESHOLD_CONF)
    merged = refresh.merge_feed(warehouse, create_df(spark, FEED, "encounter_feed"))
    assert collect_sorted_rows(
        merged.select("encounter_id", "patient_nbr", "origin")
    ) == [
        (1, 1, "kept"),
        (2, 7, "updated"),
        (4, 3, "kept"),
        (5, None, "kept"),
        (6, None, "inserted"),
        (None, 4, "kept"),
    ]
    assert "partitioning" not in get_query_plan(merged)


def test_feeds_rewrite_only_affected_files_and_can_arrive_out_of_order(
    spark, warehouse
):
    encounters = [
        make_encounter(encounter_id, encounter_id // 2) for encounter_id in range(400)
    ]
    warehouse.replace(
        RAW_ENCOUNTERS,
        create_df(spark, encounters).repartitionByRange(4, "encounter_id"),
    )
    for table, df in build.build_marts(warehouse).items():
        warehouse.replace(table, df.repartitionByRange(4, df.columns[0]))
    tables = (RAW_ENCOUNTERS, FCT_ENCOUNTER, DIM_PATIENT)
    files_before = [warehouse.version(table).file_parts() for table in tables]

    def apply_feed(*messages: dict) -> list[list[tuple]]:
        refresh.merge_feed(
            warehouse, create_df(spark, list(messages), "encounter_feed")
        )
        refresh.refresh_marts(
            warehouse, create_df(spark, list(messages), "encounter_feed")
        )
        return collect_tables(warehouse, RAW_ENCOUNTERS, *MARTS)

    latest_snapshot = apply_feed(
        make_upsert_message(9, 4, 999, diag_1="250"), make_delete_message(8, 5)
    )
    assert [
        len(warehouse.version(table).file_parts() & old_files)
        for table, old_files in zip(tables, files_before)
    ] == [3, 3, 3]
    assert collect_sorted_rows(spark.table("raw.diabetic_data")) == latest_snapshot[0]
    assert (
        apply_feed(make_upsert_message(3, 4, 2), make_upsert_message(2, 5, 2))
        == latest_snapshot
    )

    active_folders = {
        Path(path).parent.name
        for table in tables
        for path in warehouse.read(table).inputFiles()
    }
    assert active_folders.isdisjoint(
        Path(folder).name for folder in warehouse.superseded_folders()
    )
    build.build_marts(warehouse)
    assert collect_tables(warehouse, RAW_ENCOUNTERS, *MARTS) == latest_snapshot


@pytest.mark.parametrize(
    "change",
    [
        make_delete_message(1, 1),
        make_upsert_message(1, 1, 8),
        make_upsert_message(1, 1, 1, diag_1="428.1"),
    ],
)
def test_reconciliation_detects_stale_fact(spark, loaded, change):
    build.build_marts(loaded)
    refresh.merge_feed(loaded, create_df(spark, [change], "encounter_feed"))
    failed = (
        mart_reconciliation(spark, loaded.root)
        .filter("NOT passed")
        .select("model_name", "mismatched_keys")
    )
    assert collect_sorted_rows(failed) == [("fct_encounter", 1)]


def test_quality_queries_detect_stale_dimensions_without_modifying_catalog(
    spark, loaded
):
    build.build_marts(loaded)
    refresh.merge_feed(
        loaded,
        create_df(
            spark, [make_upsert_message(1, 1, 1, time_in_hospital=9)], "encounter_feed"
        ),
    )
    build.build_marts(loaded, dimensions=[])

    def list_catalog_files() -> list[list[str]]:
        return [
            sorted(spark.table(loaded.name_of(table)).inputFiles())
            for table in (RAW_ENCOUNTERS, *MARTS)
        ]

    before = list_catalog_files()
    failed = (
        mart_reconciliation(spark, loaded.root)
        .filter("NOT passed")
        .select("model_name", "mismatched_keys")
    )
    assert collect_sorted_rows(failed) == [
        ("dim_diagnosis_category", 1),
        ("dim_patient", 1),
    ]
    mart_checks(spark, loaded.root)
    assert list_catalog_files() == before


def test_data_dictionary_describes_every_column_across_rebuilds(spark, loaded):
    initial, rebuilt = (
        dictionary.build_data_dictionary(loaded, [RAW_ENCOUNTERS, *build.build(loaded)])
        for _ in range(2)
    )
    rows = initial.collect()
    assert rows == rebuilt.collect() and len(rows) == 165
    assert sum(len(row.checks.split(",")) for row in rows if row.checks) == 61
    assert all(row.model_description and row.column_description for row in rows)
    assert rows[0][:6] == (
        "diabetic_data",
        "encounter_id",
        "raw",
        1,
        "bigint",
        "not_null,unique",
    )
    assert (
        spark.sql("DESCRIBE staging.stg_diagnoses").first().comment
        == rows[0].column_description
    )


def test_resumed_run_skips_completed_stages(warehouse, tmp_path):
    # Synthetic records.
    path = write_lines(tmp_path / "a.csv", HEADER, *map(csv_line, STAYS))
    with stopped_after_commits(3):
        end_to_end.run_pipeline(warehouse, path, run_id="monday")
    summary = end_to_end.run_pipeline(
        reopen_warehouse(warehouse), str(tmp_path / "no longer there"), run_id="monday"
    )
    assert collect_sorted_rows(summary) == [
        ("Circulatory", "Repeat (2-5)", 1, 4, 2, 1),
        ("Circulatory", "Single-encounter", 1, 1, 1, 0),
        ("Circulatory", None, 1, 1, 0, 0),
    ]
    assert reopen_warehouse(warehouse).read(audit.CHECK_RESULTS).count() == 61
