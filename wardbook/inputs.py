"""Query inputs, read from a directory that contains either plain Parquet tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.models import marts, staging
from wardbook.plans import build, load
from wardbook.sources import code_lists, encounter_csv
from wardbook.sources.tables import read_table, table_path
from wardbook.storage.warehouse import SCHEMAS, Relation, Warehouse


class Inputs:
    """Lazy access to the tables in a data directory (see :mod:`wardbook.sources.tables`) and their derived models.

    The fact table is a simple projection of the raw table, so a report built on it reads only the raw columns it
    needs and costs no more than one built on the materialized mart.
    """

    # Catalog schemas for the scratch tables that queries write.
    scratch_schemas = SCHEMAS

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def raw(self) -> DataFrame:
        return read_table(self.spark, self.folder, "diabetic_data")

    @property
    def raw_location(self) -> str:
        return table_path(self.folder, "diabetic_data")

    @property
    def encounters(self) -> DataFrame:
        return staging.stg_encounters(self.raw)

    @property
    def fact(self) -> DataFrame:
        return marts.build_fact_from_raw(self.raw)

    @property
    def patients(self) -> DataFrame:
        return marts.dim_patient(self.fact)

    @property
    def extract(self) -> DataFrame:
        """The lines of the CSV extract after validation."""
        return encounter_csv.validate_lines(
            read_table(self.spark, self.folder, "encounter_csv")
        )

    @property
    def code_entries(self) -> DataFrame:
        return code_lists.parse_code_lists(
            read_table(self.spark, self.folder, "ids_mapping")
        )

    @property
    def feed(self) -> DataFrame:
        return read_table(self.spark, self.folder, "encounter_feed")

    @property
    def hospitals(self) -> DataFrame:
        return read_table(self.spark, self.folder, "hospitals")

    @property
    def payments(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stay_payments")

    def empty_warehouse(self) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return Warehouse.in_scratch(self.spark, self.scratch_schemas)

    def scratch_warehouse(self) -> Warehouse:
        """Create a warehouse in the shared scratch directory and attach the input encounters as its raw table."""
        warehouse = self.empty_warehouse()
        warehouse.attach(staging.RAW_ENCOUNTERS, self.raw_location, self.raw)
        return warehouse

    def stored_marts(self) -> dict[Relation, DataFrame]:
        """Return the materialized fact and dimension tables, building them first for a plain data directory."""
        return build.build_marts(self.scratch_warehouse())


class WarehouseInputs(Inputs):
    """Inputs backed by warehouse tables, including marts once built. Feed and hospitals are read from its root."""

    # Prefix the scratch schemas to avoid colliding with the warehouse's own.
    scratch_schemas = {layer: f"scratch_{schema}" for layer, schema in SCHEMAS.items()}

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse
        self._raw = warehouse.stored_version(staging.RAW_ENCOUNTERS)

    @property
    def raw(self) -> DataFrame:
        return self._raw.rows.drop("file_name", "line_no")

    @property
    def raw_location(self) -> str:
        return self._raw.location

    @property
    def fact(self) -> DataFrame:
        version = self._warehouse.stored_version(marts.FCT_ENCOUNTER)
        return version.rows if version else super().fact

    @property
    def patients(self) -> DataFrame:
        version = self._warehouse.stored_version(marts.DIM_PATIENT)
        return version.rows if version else super().patients

    @property
    def code_entries(self) -> DataFrame:
        return load.read_code_entries(self._warehouse)

    def stored_marts(self) -> dict[Relation, DataFrame]:
        tables = (marts.FCT_ENCOUNTER, *build.DIMENSIONS)
        self._warehouse.require(*tables)
        return {table: self._warehouse.stored_version(table).rows for table in tables}


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Return warehouse-backed inputs if ``folder`` is a warehouse root, otherwise inputs over its Parquet tables."""
    warehouse = Warehouse(spark, str(folder))
    return (
        WarehouseInputs(warehouse)
        if warehouse.exists(staging.RAW_ENCOUNTERS)
        else Inputs(spark, str(folder))
    )
