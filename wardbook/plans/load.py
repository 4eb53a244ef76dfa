"""Load the encounter files and the code-list file into the raw layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.operators.reshape import create_local_table, union_all
from wardbook.sources import code_lists, encounter_csv, schemas, text_lines
from wardbook.storage.scratch import short_lived_stashes, stash
from wardbook.storage.warehouse import Relation, Warehouse

log = logging.getLogger(__name__)

CHECK_HEADERS_CONF = "spark.wardbook.checkHeaders"

REJECTED_LINES = Relation(
    "quality", "rejected_lines", "The loaded lines that are not valid records."
)
CODE_TABLES = {
    section: Relation("raw", f"ids_{section}", f"What the codes in {section}_id mean.")
    for section in code_lists.SECTIONS
}

_CODE_ENTRY_SCHEMA = "section string, line_no bigint, code int, description string"
_MAX_REPORTED_FILES = 10


def load(
    warehouse: Warehouse,
    encounter_path: str,
    code_list_path: str | None = None,
    line_separator: str | None = None,
) -> DataFrame:
    """Load the raw layer and return the row count of each table."""
    load_encounters(warehouse, encounter_path, line_separator)
    if code_list_path:
        load_code_lists(warehouse, code_list_path, line_separator)
    return count_loaded_rows(warehouse)


def load_encounters(
    warehouse: Warehouse, path: str, line_separator: str | None = None
) -> DataFrame:
    """Overwrite the raw and rejected-lines tables from the CSV files at ``path``, and return the raw table.

    Columns are mapped by position. Fails before changing any table if no files are found or a header lists the
    columns in a different order.
    """
    with short_lived_stashes(warehouse.spark), text_lines.fixed_splits(warehouse.spark):
        lines_df = text_lines.number_lines(
            text_lines.require_text(warehouse.spark, path, line_separator)
        )
        check_headers(lines_df)
        validated_df = encounter_csv.validate_lines(lines_df)
        rejected_version = warehouse.stage(
            REJECTED_LINES, encounter_csv.get_rejected_lines(validated_df)
        )
        raw_version = warehouse.stage(
            RAW_ENCOUNTERS, encounter_csv.parse_valid_rows(validated_df)
        )

    warehouse.publish(REJECTED_LINES, rejected_version)
    return warehouse.publish(RAW_ENCOUNTERS, raw_version)


def check_headers(lines_df: DataFrame) -> None:
    """Raise if a file's header has reordered columns, and warn about files that appear to have no header.

    When ``spark.wardbook.checkHeaders`` is false, each file's first line is skipped without validation.
    """
    if lines_df.sparkSession.conf.get(CHECK_HEADERS_CONF, "true").lower() == "false":
        return
    unexpected_headers = (
        encounter_csv.find_unexpected_headers(lines_df)
        .orderBy(F.desc("is_reordered"), "file_name")
        .take(_MAX_REPORTED_FILES)
    )
    if reordered_files := ", ".join(
        name for name, is_reordered in unexpected_headers if is_reordered
    ):
        raise text_lines.InvalidInputError(
            f"the columns of {reordered_files} are in another order; load by header"
        )
    if unexpected_headers:
        log.warning(
            "files such as %s do not start with the expected header",
            ", ".join(name for name, _ in unexpected_headers),
        )


def import_encounters(warehouse: Warehouse, encounters_df: DataFrame) -> DataFrame:
    """Overwrite the raw table with encounters already parsed by another tool, and return the stored rows."""
    return warehouse.replace(RAW_ENCOUNTERS, schemas.conform_to_schema(encounters_df))


def load_code_lists(
    warehouse: Warehouse, path: str, line_separator: str | None = None
) -> DataFrame:
    """Overwrite the lookup table for each non-empty section, and return all entries.

    The file is optional. If it is missing, the result is empty and the tables are left unchanged.
    """
    text = text_lines.open_text(warehouse.spark, path, line_separator)
    if text is None:
        log.warning("no code-list file at %s; the lookup tables stay as they are", path)
        return create_local_table(warehouse.spark, [], _CODE_ENTRY_SCHEMA)

    with text_lines.fixed_splits(warehouse.spark):
        entries_df = stash(
            code_lists.parse_code_lists(text_lines.number_lines(text))
        ).coalesce(1)
    for (section,) in entries_df.select("section").distinct().collect():
        section_df = entries_df.filter(
            F.col("section") == section
        ).sortWithinPartitions("line_no")
        warehouse.replace(
            CODE_TABLES[section],
            section_df.selectExpr(f"code AS {section}_id", "description"),
        )
    return entries_df


def read_code_entries(warehouse: Warehouse) -> DataFrame:
    """Read the existing lookup tables. Each is one file in source order, so the row index serves as ``line_no``."""
    entry_dfs = [create_local_table(warehouse.spark, [], _CODE_ENTRY_SCHEMA)]
    for section, table in CODE_TABLES.items():
        version = warehouse.stored_version(table)
        if version:
            columns = (
                f"'{section}' AS section",
                "_metadata.row_index AS line_no",
                f"{section}_id AS code",
            )
            entry_dfs.append(version.rows.selectExpr(*columns, "description"))
    return union_all(entry_dfs)


def count_loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the raw table, which must exist, and for any existing lookup tables."""
    tables = [RAW_ENCOUNTERS, *filter(warehouse.exists, CODE_TABLES.values())]
    return union_all(
        warehouse.read(table).agg(
            F.lit(warehouse.name_of(table)).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for table in tables
    )
