"""Copy-on-write upserts and deletes that rewrite only the files containing the changed keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wardbook.operators.joins import lookup_join
from wardbook.operators.marks import (
    MATCH_FLAG_COLUMN,
    flag_matches_in_batches,
    get_matched_rows,
)
from wardbook.storage.scratch import SizedDataFrame
from wardbook.storage.versions import Version, source_file_part, folder_of
from wardbook.storage.warehouse import Relation, Warehouse


class StagedChange(NamedTuple):
    """A staged table version containing the ``kept`` and ``added`` rows, along with the rows ``removed`` from it."""

    version: Version
    kept: DataFrame
    added: DataFrame
    removed: DataFrame


def stage_change(
    warehouse: Warehouse,
    table: Relation,
    changed_keys: SizedDataFrame,
    added_df: DataFrame,
) -> StagedChange:
    """Stage a version that deletes rows matching the distinct ``changed_keys`` (null-safe) and appends ``added_df``.

    A scan of the key columns finds the files to rewrite, and their unmatched rows are copied without a shuffle.
    An external table is copied in full. Range-partition ``added_df`` by key so that later changes to
    adjacent keys also touch few files.
    """
    current_version = warehouse.version(table)
    folder = warehouse.folder(table)
    key_columns = changed_keys.rows.columns
    affected_df = current_version.rows
    retained_parts = []
    if current_version.parts:
        key_locations_df = current_version.rows.select(
            *key_columns, source_file_part().alias("part")
        )
        matched_df = lookup_join(
            key_locations_df, changed_keys, key_columns, "left_semi", null_matches=True
        )
        affected_files = {
            row.part for row in matched_df.select("part").distinct().collect()
        }
        affected_folders = set(map(folder_of, affected_files))
        affected_df = folder.read_parts(affected_files, current_version.rows.schema)
        retained_parts = sorted(
            {
                (
                    part
                    if folder_of(part) in affected_folders
                    or part in current_version.parts
                    else folder_of(part)
                )
                for part in current_version.file_parts() - affected_files
            }
        )

    removed_df = affected_df
    if affected_df.inputFiles():
        batches = flag_matches_in_batches(affected_df, changed_keys)
        removed_df = get_matched_rows(batches)
        for batch_df in batches:
            retained_parts += folder.write(
                batch_df.filter(f"NOT {MATCH_FLAG_COLUMN}").drop(MATCH_FLAG_COLUMN)
            ).parts
    new_version = folder.write(warehouse.widened(table, added_df), retained_parts)
    return StagedChange(
        new_version,
        kept=folder.read_parts(retained_parts, new_version.rows.schema),
        added=folder.read_parts(new_version.parts[-1:], new_version.rows.schema),
        removed=removed_df,
    )
