"""The project's tables and views, registered in the Spark catalog under each layer's schema."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.glossary import COLUMN_DESCRIPTIONS
from wardbook.storage import files, scratch
from wardbook.storage.versions import MissingTableError, Version, VersionedFolder

# The catalog schema of each layer.
SCHEMAS = {
    "raw": "raw",
    "staging": "staging",
    "marts": "analytics",
    "quality": "quality",
}


class Relation(NamedTuple):
    """A table or view, identified by layer and name. The description is used as its catalog comment."""

    layer: str
    name: str
    description: str = ""


class Warehouse:
    """Versioned Parquet tables under one root directory.

    Every write creates a new version alongside the previous one and then points the catalog at it, so readers
    always see a consistent snapshot. Storage is the source of truth: a session with an empty catalog
    re-registers each table on first read.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str | None] = SCHEMAS,
        default_schema: str = "default",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._schemas = schemas
        self._default_schema = default_schema
        self._current: dict[Relation, Version] = {}
        self._created_schemas: set[str] = set()

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, schemas: Mapping[str, str] = SCHEMAS
    ) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch.new_scratch_path(spark, "warehouse"), schemas)

    def schema_of(self, relation: Relation) -> str:
        """Return the layer's configured schema name, only trimmed, or the default schema if none is set."""
        configured_schema = self._schemas.get(relation.layer)
        return (
            self._default_schema
            if configured_schema is None
            else configured_schema.strip()
        )

    def name_of(self, relation: Relation) -> str:
        """Return the unquoted, schema-qualified name for display."""
        return f"{self.schema_of(relation)}.{relation.name}"

    def sql_name(self, relation: Relation) -> str:
        """Return the schema-qualified name, quoted for use in SQL."""
        return f"{sql.identifier(self.schema_of(relation))}.{sql.identifier(relation.name)}"

    def exists(self, table: Relation) -> bool:
        return table in self._current or bool(self.folder(table).committed())

    def stored_version(self, table: Relation) -> Version | None:
        """Return the latest published version in storage, if any, without updating the catalog."""
        return self.folder(table).latest()

    def require(self, *tables: Relation) -> None:
        """Raise ``MissingTableError`` if any of the tables does not exist."""
        for table in tables:
            if not self.exists(table):
                raise MissingTableError(
                    f"{self.name_of(table)} has not been stored under {self.root}"
                )

    def version(self, table: Relation) -> Version:
        """Return the table's current version, registering it in the session catalog if needed."""
        self.require(table)
        cached = self._current.get(table)
        latest_part = [
            location.rsplit("/", 1)[1]
            for location in self.folder(table).committed().values()
        ][-1:]
        if cached is None or (cached.parts and cached.parts[-1:] != latest_part):
            self._register(table, self.stored_version(table))
        return self._current[table]

    def read(self, table: Relation) -> DataFrame:
        """Read the current version of a table."""
        return self.version(table).rows

    def attach(self, table: Relation, location: str, df: DataFrame) -> None:
        """Register external Parquet files as the table's current version. The files are never modified."""
        self._register(table, Version(files.qualify_path(self.spark, location), df))

    def stage(self, table: Relation, df: DataFrame) -> Version:
        """Write the next version of a table. Readers do not see it until it is published."""
        return self.folder(table).write(df)

    def publish(self, table: Relation, version: Version) -> DataFrame:
        """Commit a staged version, register it as current and return its rows."""
        self.folder(table).commit(version)
        self._register(table, version)
        return version.rows

    def replace(self, table: Relation, df: DataFrame) -> DataFrame:
        """Replace a table and return its stored rows."""
        return self.publish(table, self.stage(table, df))

    def append(self, table: Relation, df: DataFrame, idempotency_key: str) -> DataFrame:
        """Append ``df`` unless ``idempotency_key`` is already committed, and return the rows stored for that key."""
        folder = self.folder(table)
        suffix = f".{idempotency_key}"
        existing_parts = self.version(table).parts if self.exists(table) else []
        for location in folder.committed().values():
            if location.endswith(suffix):
                return self.spark.read.parquet(location)
        if self.exists(table):
            # Attached external files must be copied into the warehouse first.
            df = self.widened(table, df)
            existing_parts = existing_parts or self.stage(table, self.read(table)).parts
        version = folder.write(df, existing_parts, suffix)
        self.publish(table, version)
        return folder.read_parts(version.parts[-1:], df.schema)

    def widened(self, table: Relation, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table's schema: existing columns first, null if missing, then any new columns."""
        table_dtypes = dict(self.read(table).dtypes)
        missing_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in table_dtypes.items()
            if name not in df.columns
        }
        return df.withColumns(missing_cols).select(
            *dict.fromkeys([*table_dtypes, *df.columns])
        )

    def create_view(self, view: Relation, query: str) -> DataFrame:
        """Create or replace a permanent view and return its rows."""
        self._create_schema(view)
        name = self.sql_name(view)
        comment = sql.literal(view.description)
        columns_ddl = ", ".join(
            f"{sql.identifier(col)}{_comment_clause(col)}"
            for col in self.spark.sql(query).columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {comment} AS {query}"
        )
        return self.spark.table(name)

    def superseded_folders(self) -> list[str]:
        """List the directories of old versions that no current version references. They can be deleted."""
        tables = (
            Relation(layer, name)
            for layer in SCHEMAS
            for name in files.list_names(self.spark, self._path(layer))
        )
        return sorted(
            folder for table in tables for folder in self.folder(table).superseded()
        )

    def folder(self, table: Relation) -> VersionedFolder:
        return VersionedFolder(self.spark, self._path(table.layer, table.name))

    def _path(self, *segments: str) -> str:
        return "/".join([self.root, *segments])

    def _create_schema(self, relation: Relation) -> None:
        schema = self.schema_of(relation)
        if schema not in self._created_schemas:
            location = sql.literal(self._path(relation.layer))
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {sql.identifier(schema)} LOCATION {location}"
            )
            self._created_schemas.add(schema)

    def _register(self, table: Relation, version: Version) -> None:
        """Register a version in the catalog. Tables are external, so dropping one does not delete its files."""
        self._create_schema(table)
        name = self.sql_name(table)
        location = sql.literal(version.location)
        comment = sql.literal(table.description)
        expected_fields = [
            (col, dtype, COLUMN_DESCRIPTIONS.get(col))
            for col, dtype in version.rows.dtypes
        ]
        columns_ddl = ", ".join(
            f"{sql.identifier(col)} {dtype}{_comment_clause(col)}"
            for col, dtype, _ in expected_fields
        )
        create_sql = f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {location} COMMENT {comment}"
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(create_sql)
        elif self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise RuntimeError(
                f"{self.name_of(table)} belongs to someone else; configure another schema name"
            )
        else:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
            actual_schema = self.spark.table(name).schema
            if [
                (f.name, f.dataType.simpleString(), f.metadata.get("comment"))
                for f in actual_schema
            ] != expected_fields:
                self.spark.sql(f"DROP TABLE {name}")
                self.spark.sql(create_sql)
        self._current[table] = version


def _comment_clause(column: str) -> str:
    return (
        f" COMMENT {sql.literal(COLUMN_DESCRIPTIONS[column])}"
        if column in COLUMN_DESCRIPTIONS
        else ""
    )
