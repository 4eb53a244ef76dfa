"""End-to-end tests for typical CLI workflows. All records are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import (
    HEADER,
    csv_line,
    make_upsert_message,
    make_encounter,
    make_delete_message,
    write_lines,
)
from wardbook import cli
from wardbook.catalog import QUERIES


def wardbook(*args) -> int:
    return cli.main([str(arg) for arg in args])


def write_feed(feed_dir, *messages: dict):
    feed_dir.mkdir()
    pq.write_table(
        made_up.create_arrow_table("encounter_feed", list(messages)),
        feed_dir / "0.parquet",
    )
    return feed_dir


def test_end_to_end_from_csv_to_refreshed_report(spark, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    report_dir = tmp_path / "report"
    encounters_path = write_lines(
        tmp_path / "a.csv",
        HEADER,
        csv_line(make_encounter(1)),
        csv_line(make_encounter(2)),
    )
    codes_path = write_lines(
        tmp_path / "codes.csv",
        "admission_type_id,description",
        "1,Urgent",
        "1,Emergency",
    )
    assert (
        wardbook(
            "run",
            "--warehouse",
            warehouse_dir,
            "--encounters",
            encounters_path,
            "--code-lists",
            codes_path,
        )
        == cli.SUCCESS
    )

    feed_dir = write_feed(
        tmp_path / "feed",
        make_delete_message(1, 1),
        make_upsert_message(2, 3, 5, readmitted="maybe"),
    )
    assert (
        wardbook("refresh", "--warehouse", warehouse_dir, "--feed", feed_dir)
        == cli.SUCCESS
    )
    assert wardbook("reconcile", "--warehouse", warehouse_dir) == cli.SUCCESS
    assert (
        wardbook("test", "--warehouse", warehouse_dir, "--layer", "source")
        == cli.FAILED_CHECKS
    )

    assert (
        wardbook(
            "query",
            "labeled_encounter_export",
            "--data",
            warehouse_dir,
            "--output",
            report_dir,
        )
        == cli.SUCCESS
    )
    exported_df = spark.read.parquet(str(report_dir)).select(
        "encounter_id", "patient_id", "admission_type"
    )
    assert collect_sorted_rows(exported_df) == [(2, 1, "Urgent"), (3, 5, "Urgent")]


def test_import_and_build_with_custom_schema_name(spark, messy_dir, tmp_path, capsys):
    warehouse_args = ("--warehouse", tmp_path, "--marts-schema", "reporting")
    assert (
        wardbook(
            "import",
            *warehouse_args,
            "--encounters",
            f"{messy_dir}/diabetic_data.parquet",
        )
        == cli.SUCCESS
    )
    assert wardbook("build", *warehouse_args, "--strict-codes") == cli.BAD_INPUT
    assert wardbook("build", *warehouse_args) == cli.SUCCESS
    assert wardbook("quarantine", *warehouse_args) == cli.SUCCESS
    assert spark.table("reporting.dim_diagnosis_category").count() == 9
    assert "missing_patient" in capsys.readouterr().out


def test_missing_inputs_exit_with_error_message(spark, tmp_path, caplog):
    assert (
        wardbook(
            "load", "--warehouse", tmp_path, "--encounters", tmp_path / "absent.csv"
        )
        == cli.BAD_INPUT
    )
    assert wardbook("build", "--warehouse", tmp_path) == cli.BAD_INPUT
    assert "absent.csv" in caplog.text and "has not been stored" in caplog.text


def test_stream_processes_available_data(spark, tmp_path, capsys):
    feed_dir = write_feed(tmp_path / "feed", make_upsert_message(1, 1, insulin="Up"))
    assert (
        wardbook(
            "stream", "dose-changes", "--source", feed_dir, "--folder", tmp_path / "job"
        )
        == cli.SUCCESS
    )
    assert "insulin" in capsys.readouterr().out


def test_lists_every_query_with_documented_description(capsys):
    assert wardbook("list") == cli.SUCCESS
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, description in descriptions.items()
        if f"| `{name}` | {description} |" not in docs_text
    ] == []
