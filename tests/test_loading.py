"""Test ingestion from files on disk. All input lines are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import gzip
import logging

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import collect_sorted_rows
from tests.made_up import HEADER, csv_line, make_encounter, write_lines
from tests.stops import stopped_after_commits
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans import load
from wardbook.plans.load_by_header import load_by_header
from wardbook.sources import encounter_csv, schemas, text_lines
from wardbook.storage.warehouse import Warehouse


def validate_csv_lines(spark, *lines: str):
    rows = [
        {"file_name": "a.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 2)
    ]
    return encounter_csv.validate_lines(made_up.create_df(spark, rows, "encounter_csv"))


def test_csv_round_trip_preserves_rows(warehouse, tmp_path):
    rows = [
        make_encounter(
            2**63 - 1, -(2**63), time_in_hospital=-(2**31), num_procedures=2**31 - 1
        ),
        make_encounter(
            None,
            None,
            medical_specialty='Ear, "Nose" and Throat',
            race=" padded ",
            payer_code="😀",
        ),
        make_encounter(3, diag_1="008", diag_2="none", medical_specialty='",' * 20_000),
    ]
    path = write_lines(tmp_path / "a.csv", HEADER, *map(csv_line, rows))
    loaded_df = load.load_encounters(warehouse, path)
    assert collect_sorted_rows(loaded_df) == [
        ("a.csv", line_no, *row.values()) for line_no, row in enumerate(rows, 2)
    ]
    assert collect_sorted_rows(
        warehouse.spark.table("raw.diabetic_data")
    ) == collect_sorted_rows(loaded_df)


def test_quoted_and_unquoted_missing_markers_parse_as_null(spark):
    values = [
        value
        for marker in encounter_csv.MISSING_MARKERS
        for value in (marker, f'"{marker}"')
    ]
    lines_df = validate_csv_lines(
        spark,
        *(
            csv_line(make_encounter(1), race=value, time_in_hospital=value)
            for value in values
        ),
    )
    assert collect_sorted_rows(
        encounter_csv.parse_valid_rows(lines_df).select("race", "time_in_hospital")
    ) == [(None, None)] * len(values)


def test_validation_reports_rejection_reason_and_column(spark):
    valid_line = csv_line(make_encounter(1))
    expected = {
        valid_line: (None, None),
        "1,2": (None, None),
        csv_line(make_encounter(1), num_procedures=" +7 "): (None, None),
        csv_line(make_encounter(1), race='five"six'): (None, None),
        valid_line + ",": ("too_many_fields", None),
        "x" + valid_line + ",": ("too_many_fields", None),
        valid_line + ',"open': ("broken_quoting", None),
        csv_line(make_encounter(1), race='"shut"late'): ("broken_quoting", None),
        HEADER: ("bad_integer", "encounter_id"),
        csv_line(make_encounter(1), patient_nbr="9223372036854775808"): (
            "bad_integer",
            "patient_nbr",
        ),
        csv_line(make_encounter(1), num_procedures="2147483648"): (
            "bad_integer",
            "num_procedures",
        ),
        csv_line(make_encounter(1), time_in_hospital="7.0", number_diagnoses="x"): (
            "bad_integer",
            "time_in_hospital",
        ),
        csv_line(make_encounter(1), number_diagnoses="٧"): (
            "bad_integer",
            "number_diagnoses",
        ),
        csv_line(make_encounter(1), number_diagnoses=" "): (
            "bad_integer",
            "number_diagnoses",
        ),
    }
    actual = collect_sorted_rows(
        validate_csv_lines(spark, *expected).select("line_text", "reason", "bad_column")
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_line_numbers_are_stable_across_splits_line_endings_and_compression(
    spark, tmp_path, with_settings
):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 2_000)]
    (tmp_path / "unix +%20.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.txt").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with_settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    text_df = text_lines.require_text(spark, str(tmp_path))
    assert text_df.select("split_start").distinct().count() > 5
    assert collect_sorted_rows(
        text_lines.number_lines(text_df).select("file_name", "line_no", "line_text")
    ) == [
        (name, line_no, line)
        for name in ("packed.txt.gz", "unix +%20.txt", "windows.txt")
        for line_no, line in enumerate(lines, 1)
    ]


def test_quarantines_rejected_lines_and_warns_on_unexpected_header(
    warehouse, tmp_path, caplog
):
    write_lines(
        tmp_path / "in" / "a.csv", HEADER, "   ", "footer", csv_line(make_encounter(1))
    )
    write_lines(tmp_path / "in" / "b.csv", csv_line(make_encounter(2)))
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(load.load(warehouse, str(tmp_path / "in"))) == [
            ("raw.diabetic_data", 1)
        ]
    assert collect_sorted_rows(warehouse.read(load.REJECTED_LINES)) == [
        ("a.csv", 3, "footer", "bad_integer", "encounter_id")
    ]
    assert "b.csv do not start with the expected header" in caplog.text


def test_line_numbering_fails_when_input_splits_change(spark, tmp_path, with_settings):
    lines_df = text_lines.number_lines(
        text_lines.require_text(
            spark, write_lines(tmp_path / "a.txt", *["line"] * 2_000)
        )
    )
    with_settings({"spark.sql.files.maxPartitionBytes": "3000"})
    with pytest.raises(SparkRuntimeException, match="other splits"):
        lines_df.collect()


@pytest.mark.parametrize(
    ("name", "pattern"), [("_b.csv", ""), (".b.csv", "*.csv"), ("_b.csv", "_b.csv")]
)
def test_load_fails_on_hidden_extract_that_spark_would_skip(
    warehouse, tmp_path, name, pattern
):
    for file_name in ("a.csv", "_SUCCESS", ".c.csv.crc"):
        write_lines(tmp_path / "in" / file_name, HEADER, csv_line(make_encounter(1)))
    assert text_lines.require_text(warehouse.spark, str(tmp_path / "in")).count() == 2
    write_lines(tmp_path / "in" / name, HEADER, csv_line(make_encounter(2)))
    with pytest.raises(text_lines.InvalidInputError, match=name):
        load.load(warehouse, str(tmp_path / "in" / pattern))
    assert not warehouse.exists(RAW_ENCOUNTERS)


def test_reordered_columns_fail_positional_load_but_map_by_header(
    warehouse, tmp_path, caplog
):
    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    first = make_encounter(1, 10, race="Other")
    second = make_encounter(2, 10, med_change="Ch")
    write_lines(
        tmp_path / "in" / "short.csv",
        HEADER.replace("gender", " gender"),
        csv_line(make_encounter(3)),
    )
    write_lines(
        tmp_path / "in" / "turned.csv",
        f'note,{reverse_fields(HEADER).upper()},"race"',
        f"x,{reverse_fields(csv_line(first))},ignored",
        f"x,{reverse_fields(csv_line(second))}",
        f"x,{reverse_fields(csv_line(first))},one,too many",
        f"x,{reverse_fields(csv_line(first, patient_nbr='ten'))}",
    )
    with pytest.raises(text_lines.InvalidInputError, match="turned.csv"):
        load.load_encounters(warehouse, str(tmp_path / "in"))
    assert not warehouse.exists(RAW_ENCOUNTERS)

    with caplog.at_level(logging.WARNING):
        report_df = load_by_header(warehouse, str(tmp_path / "in"))
    assert "short.csv is refused: its header lacks gender" in caplog.text
    loaded_rows = collect_sorted_rows(warehouse.read(RAW_ENCOUNTERS))
    assert loaded_rows == [
        ("turned.csv", 2, *first.values()),
        ("turned.csv", 3, *second.values()),
    ]
    assert collect_sorted_rows(
        warehouse.read(load.REJECTED_LINES).select("line_no", "reason", "bad_column")
    ) == [
        (4, "too_many_fields", None),
        (5, "bad_integer", "patient_nbr"),
    ]
    assert collect_sorted_rows(
        report_df.filter("column_name IN ('race', 'gender')")
    ) == [
        ("short.csv", "gender", None, False, 0, 0),
        ("short.csv", "race", 3, False, 0, 0),
        ("turned.csv", "gender", 48, True, 2, 1),
        ("turned.csv", "race", 49, True, 2, 2),
    ]


def test_missing_encounter_files_fail_without_modifying_tables(warehouse, tmp_path):
    warehouse.replace(
        RAW_ENCOUNTERS, made_up.create_df(warehouse.spark, [make_encounter(1)])
    )
    code_lists_path = write_lines(
        tmp_path / "codes.csv", "admission_type_id,description", "1,Emergency"
    )
    (tmp_path / "empty").mkdir()
    for path in ("absent.csv", "empty", "empty/*.csv"):
        with pytest.raises(text_lines.MissingInputError):
            load.load(warehouse, str(tmp_path / path), code_lists_path)
    assert collect_sorted_rows(load.count_loaded_rows(warehouse)) == [
        ("raw.diabetic_data", 1)
    ]


def test_code_list_load_overwrites_only_non_empty_sections(warehouse, tmp_path):
    load.load_code_lists(
        warehouse, write_lines(tmp_path / "first.csv", *made_up.CODE_LIST_LINES)
    )
    updated_lines = (
        "admission_type_id,description",
        "admission_source_id,description",
        "9,Transfer",
    )
    load.load_code_lists(warehouse, write_lines(tmp_path / "later.csv", *updated_lines))
    assert load.load_code_lists(warehouse, str(tmp_path / "absent.csv")).isEmpty()

    admission_types_df = warehouse.spark.table("raw.ids_admission_type")
    assert admission_types_df.dtypes == [
        ("admission_type_id", "int"),
        ("description", "string"),
    ]
    assert collect_sorted_rows(admission_types_df) == [
        (1, "Emergency"),
        (1, "Emergency again"),
        (2, " Urgent"),
        (3, "NULL"),
        (7, None),
        (None, ""),
        (None, "Description"),
        (None, "no code"),
    ]
    assert collect_sorted_rows(warehouse.spark.table("raw.ids_admission_source")) == [
        (9, "Transfer")
    ]


def test_retrying_interrupted_load_is_idempotent(warehouse, tmp_path):
    encounters_path = write_lines(
        tmp_path / "a.csv",
        HEADER,
        csv_line(make_encounter(1)),
        csv_line(make_encounter(1)),
    )
    code_lists_path = write_lines(
        tmp_path / "codes.csv", "admission_type_id,description", "1,Emergency"
    )
    with stopped_after_commits(2):
        load.load(warehouse, encounters_path, code_lists_path)
    counts_df = load.load(
        Warehouse(warehouse.spark, warehouse.root), encounters_path, code_lists_path
    )
    assert collect_sorted_rows(counts_df) == [
        ("raw.diabetic_data", 2),
        ("raw.ids_admission_type", 1),
    ]


def test_import_conforms_external_encounters_to_schema(warehouse):
    rows = [
        make_encounter(
            1,
            time_in_hospital=4,
            num_procedures=None,
            a1cresult=">8",
            glyburide_metformin="Up",
            med_change="Ch",
        )
    ]
    external_df = (
        made_up.create_df(warehouse.spark, rows)
        .toDF(*HEADER.split(","))
        .withColumns(
            {
                "time_in_hospital": F.lit(3.5),
                "num_procedures": F.lit(float("nan")),
                "extra": F.lit(1),
            }
        )
    )
    imported_df = load.import_encounters(warehouse, external_df)
    assert imported_df.dtypes == list(schemas.ENCOUNTER_SCHEMA.items())
    assert collect_sorted_rows(imported_df) == [tuple(rows[0].values())]
    with pytest.raises(ValueError, match="med_change"):
        schemas.conform_to_schema(external_df.drop("change"))
