"""Parse encounter extracts into typed rows and report a rejection reason for each invalid line.

Spark's CSV reader supports only one null marker, silently repairs malformed quoting and does not expose source
line numbers. Extracts are therefore read as text and split into the schema's columns with built-in
expressions. Every line is classified as exactly one of skipped (header or blank), loaded or rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.operators.reshape import with_column_evaluated_once
from wardbook.sources.schemas import ENCOUNTER_SCHEMA, HEADER_ALIASES

# Values treated as null: the extract's own "?" marker, plus those written by spreadsheets and pandas.
MISSING_MARKERS = (
    "",
    "?",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

LEDGER_SCHEMA = (
    "file_name string, total_lines bigint, loaded_rows bigint, rejected_lines bigint, skipped_lines bigint,"
    " missing_cells bigint"
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")[^,]*+)'
_WELL_QUOTED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A *[+-]?[0-9]+ *\z"

# Fast path: most lines have 50 well-formed fields with integers missing or too short to overflow, and skip other checks.
_PLAIN_FIELDS = {
    "string": f'(?:[^,"]*+|{_QUOTED_FIELD})',
    "int": r"(?:[0-9]{0,9}+|\?)",
    "bigint": "[0-9]{0,18}+",
}
_PLAIN_LINE = (
    r"\A"
    + ",".join(_PLAIN_FIELDS[dtype] for dtype in ENCOUNTER_SCHEMA.values())
    + r"\z"
)

_IS_SKIPPED = "(line_no = 1 OR trim(line_text) = '')"
_IS_LOADED = f"(NOT {_IS_SKIPPED} AND reason IS NULL)"
_IS_REJECTED = f"(NOT {_IS_SKIPPED} AND reason IS NOT NULL)"


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the rejection ``reason`` and the offending ``bad_column``, if any. Both are null for valid lines."""
    line = F.col("line_text")
    fields = F.col("doubtful_fields")
    fields_to_validate = F.when(line.rlike(_PLAIN_LINE), F.array()).otherwise(
        _fields(line)
    )
    split_df = with_column_evaluated_once(
        lines_df, "doubtful_fields", fields_to_validate
    )
    return _with_rejection_reason(
        split_df, fields, fields, F.lit(len(ENCOUNTER_SCHEMA))
    ).select(*lines_df.columns, "reason", "bad_column")


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Parse each file's header into the schema columns' ``positions``, its ``width`` and an ``accepted`` flag.

    A file is accepted if its header contains every schema column. Files with the same name must have identical headers.
    """
    header = F.when(F.col("line_no") == 1, F.col("line_text"))
    headers_df = lines_df.groupBy("file_name").agg(
        F.when(F.min(header) == F.max(header), F.min(header)).alias("header")
    )
    fields = _fields(F.col("header"))
    positions_df = headers_df.select(
        "file_name",
        _get_column_positions(fields).alias("positions"),
        F.array_size(fields).alias("width"),
    )
    return positions_df.withColumn(
        "accepted", F.forall("positions", lambda position: position.isNotNull())
    )


def validate_lines_by_header(lines_df: DataFrame) -> DataFrame:
    """Like :func:`validate_lines`, but use each file's header layout. Also add ``arranged``, the fields in schema order."""
    split_df = with_column_evaluated_once(
        lines_df, "fields", _fields(F.col("line_text"))
    )
    reordered_df = with_column_evaluated_once(
        split_df,
        "arranged",
        F.transform("positions", lambda position: F.get("fields", position - 1)),
    )
    return _with_rejection_reason(
        reordered_df, F.col("fields"), F.col("arranged"), F.col("width")
    )


def parse_valid_rows(
    validated_df: DataFrame, fields: Column | None = None
) -> DataFrame:
    """Parse valid lines into typed rows with their source file and line number. Duplicates and null IDs are kept.

    ``fields`` holds the raw values in schema order and defaults to the line's fields in file order.
    """
    fields = _fields(F.col("line_text")) if fields is None else fields
    cells = F.transform(
        fields, lambda field: F.when(~field.isin(*MISSING_MARKERS), field)
    )
    cast_exprs = (
        f"try_cast(get(cells, {index}) AS {dtype}) AS {name}"
        for index, (name, dtype) in enumerate(ENCOUNTER_SCHEMA.items())
    )
    return with_column_evaluated_once(
        validated_df.where(_IS_LOADED), "cells", cells
    ).selectExpr("file_name", "line_no", *cast_exprs)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with the first rejection reason that applies."""
    return validated_df.where(_IS_REJECTED).select(
        "file_name", "line_no", "line_text", "reason", "bad_column"
    )


def profile_rows(df: DataFrame) -> DataFrame:
    """Return a single-row load summary with ``row_count``, ``column_count`` and ``missing_cells``."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(ENCOUNTER_SCHEMA)).alias("column_count"),
        F.coalesce(F.sum(_count_missing_cells()), F.lit(0)).alias("missing_cells"),
    )


def build_file_ledger(lines_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Count the total, loaded, rejected and skipped lines and the missing cells for each file."""
    line_counts_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(F.expr(_IS_SKIPPED)).alias("skipped_lines"),
    )
    loaded_counts_df = loaded_df.groupBy("file_name").agg(
        F.count("*").alias("loaded_rows"),
        F.sum(_count_missing_cells()).alias("missing_cells"),
    )
    rejected_expr = "total_lines - loaded_rows - skipped_lines AS rejected_lines"
    return (
        line_counts_df.join(loaded_counts_df, "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name",
            "total_lines",
            "loaded_rows",
            rejected_expr,
            "skipped_lines",
            "missing_cells",
        )
    )


def find_unexpected_headers(lines_df: DataFrame) -> DataFrame:
    """Return the files whose first line does not match the expected header, with an ``is_reordered`` flag.

    A header is reordered if any schema column appears at an unexpected position.
    """
    positions = _get_column_positions(
        F.transform(_fields(F.col("line_text")), lambda field: F.trim(field))
    )
    headers_df = with_column_evaluated_once(
        lines_df.where("line_no = 1"), "positions", positions
    )
    position_matches = F.transform(
        "positions", lambda position, index: position == index + 1
    )
    is_reordered = F.coalesce(F.array_contains(position_matches, False), F.lit(False))
    expected_positions = F.sequence(F.lit(1), F.lit(len(ENCOUNTER_SCHEMA)))
    return headers_df.where(F.col("positions") != expected_positions).select(
        "file_name", is_reordered.alias("is_reordered")
    )


def try_parse_integer(text: Column, dtype: str = "int") -> Column:
    """Parse ASCII digits as ``dtype``, allowing a sign and surrounding spaces. Return null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null on malformed quoting. Quote-free lines use a plain split."""

    def unquote(field: Column) -> Column:
        inner_text = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_WELL_QUOTED_LINE), F.transform(raw_fields, unquote))
        .otherwise(None)
    )


def _get_column_positions(header_fields: Column) -> Column:
    """Return each schema column's first position (1-based, null if absent), after normalizing ASCII case and hyphens."""

    def normalize_name(field: Column) -> Column:
        name = F.translate(
            field, f"{string.ascii_uppercase}-", f"{string.ascii_lowercase}_"
        )
        return F.coalesce(
            *(
                F.when(name == alias, column)
                for alias, column in HEADER_ALIASES.items()
            ),
            name,
        )

    header_names = F.transform(header_fields, normalize_name)
    schema_names = F.expr(sql.array(ENCOUNTER_SCHEMA))
    return F.transform(
        schema_names,
        lambda column: F.nullifzero(F.array_position(header_names, column).cast("int")),
    )


def _with_rejection_reason(
    lines_df: DataFrame, fields: Column, ordered_fields: Column, max_fields: Column
) -> DataFrame:
    has_extra_fields = F.array_size(fields) > max_fields
    invalid_columns = F.array_compact(
        F.transform(ordered_fields, _column_name_if_invalid_integer)
    )
    reason = (
        F.when(fields.isNull(), "broken_quoting")
        .when(has_extra_fields, "too_many_fields")
        .when(F.col("bad_column").isNotNull(), "bad_integer")
    )
    return lines_df.withColumn(
        "bad_column", F.when(~has_extra_fields, F.get(invalid_columns, 0))
    ).withColumn("reason", reason)


def _column_name_if_invalid_integer(field: Column, position: Column) -> Column:
    """Return the column name at ``position`` if it is an integer column and ``field`` is neither valid nor missing."""
    name = F.get(F.expr(sql.array(ENCOUNTER_SCHEMA.keys())), position)
    dtype = F.get(F.expr(sql.array(ENCOUNTER_SCHEMA.values())), position)
    parsed_value = F.when(dtype == "int", try_parse_integer(field, "int")).otherwise(
        try_parse_integer(field, "bigint")
    )
    return F.when(
        (dtype != "string") & ~field.isin(*MISSING_MARKERS) & parsed_value.isNull(),
        name,
    )


def _count_missing_cells() -> Column:
    return F.expr(
        " + ".join(f"CAST({name} IS NULL AS INT)" for name in ENCOUNTER_SCHEMA)
    )
