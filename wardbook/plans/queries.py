"""Warehouse jobs over a data directory. Each runs in a new warehouse under the session's shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.inputs import open_inputs
from wardbook.models.staging import RAW_ENCOUNTERS
from wardbook.plans import build, dictionary, load, refresh
from wardbook.sources import encounter_csv


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and missing values loaded from the CSV extract."""
    return encounter_csv.profile_rows(
        encounter_csv.parse_valid_rows(open_inputs(spark, data_dir).extract)
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the rejected lines of the CSV extract so the data provider can fix them."""
    inputs = open_inputs(spark, data_dir)
    return inputs.empty_warehouse().replace(
        load.REJECTED_LINES, encounter_csv.get_rejected_lines(inputs.extract)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all staging views and mart tables from the raw table, and list them with their sizes."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    return build.inventory(warehouse, build.build(warehouse))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models and list their columns from the catalog, with types, descriptions and data tests."""
    warehouse = open_inputs(spark, data_dir).scratch_warehouse()
    return dictionary.build_data_dictionary(
        warehouse, [RAW_ENCOUNTERS, *build.build(warehouse)]
    )


def merge_feed_into_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the raw table, and return it with each row's origin."""
    inputs = open_inputs(spark, data_dir)
    return refresh.merge_feed(inputs.scratch_warehouse(), inputs.feed)


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, apply the feed, and return the patient dimension with the affected patients flagged."""
    inputs = open_inputs(spark, data_dir)
    warehouse = inputs.scratch_warehouse()
    build.build_marts(warehouse)
    return refresh.refresh_marts(warehouse, inputs.feed)
