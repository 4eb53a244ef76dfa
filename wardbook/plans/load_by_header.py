"""Load extracts with any column order by mapping columns to the names in each file's header."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.operators.joins import lookup_join
from wardbook.plans.load import REJECTED_LINES
from wardbook.sources import encounter_csv, text_lines
from wardbook.sources.schemas import ENCOUNTER_SCHEMA
from wardbook.storage.scratch import short_lived_stashes
from wardbook.storage.warehouse import Relation, Warehouse

log = logging.getLogger(__name__)

FILE_HEADERS = Relation(
    "quality",
    "file_headers",
    "Where the files of the last load by header name each column.",
)


def load_by_header(
    warehouse: Warehouse, path: str, line_separator: str | None = None
) -> DataFrame:
    """Overwrite the raw and rejected-lines tables from the CSVs at ``path``, and return :func:`build_column_report`.

    A file whose header is missing any of the 50 columns is rejected entirely, with a warning logged before anything
    is published. Fails before changing any table if no files are found.
    """
    with short_lived_stashes(warehouse.spark), text_lines.fixed_splits(warehouse.spark):
        lines_df = text_lines.number_lines(
            text_lines.require_text(warehouse.spark, path, line_separator)
        )
        headers_version = warehouse.stage(
            FILE_HEADERS, encounter_csv.read_headers(lines_df)
        )
        for file_name, positions in (
            headers_version.rows.filter("NOT accepted")
            .select("file_name", "positions")
            .toLocalIterator()
        ):
            missing_columns = [
                column
                for column, position in zip(ENCOUNTER_SCHEMA, positions)
                if position is None
            ]
            log.warning(
                "%s is refused: its header lacks %s",
                file_name,
                ", ".join(missing_columns),
            )

        accepted_df = lookup_join(
            lines_df, headers_version.rows.filter("accepted"), ["file_name"], "inner"
        )
        validated_df = encounter_csv.validate_lines_by_header(accepted_df)
        staged_versions = {
            FILE_HEADERS: headers_version,
            REJECTED_LINES: warehouse.stage(
                REJECTED_LINES, encounter_csv.get_rejected_lines(validated_df)
            ),
            RAW_ENCOUNTERS: warehouse.stage(
                RAW_ENCOUNTERS,
                encounter_csv.parse_valid_rows(validated_df, F.col("arranged")),
            ),
        }
    for table, version in staged_versions.items():
        warehouse.publish(table, version)
    return build_column_report(
        warehouse.read(FILE_HEADERS), warehouse.read(RAW_ENCOUNTERS)
    )


def build_column_report(headers_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Report the header position, file acceptance status, row count and distinct count per file and column."""
    unpivot_expr = sql.stack(
        {name: f"CAST({name} AS STRING)" for name in ENCOUNTER_SCHEMA},
        "column_name",
        "value",
    )
    counts_df = (
        raw_df.selectExpr("file_name", unpivot_expr)
        .groupBy("file_name", "column_name")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    positions_expr = f"explode(map_from_arrays({sql.array(ENCOUNTER_SCHEMA)}, positions)) AS (column_name, header_position)"
    return (
        headers_df.selectExpr("file_name", positions_expr, "accepted")
        .join(counts_df, ["file_name", "column_name"], "left")
        .fillna(0, ["loaded_rows", "distinct_values"])
    )
