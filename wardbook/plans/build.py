"""Build the staging views and the mart tables from the raw table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.models import marts, staging
from wardbook.models.views import View
from wardbook.operators.reshape import union_all
from wardbook.quality.diagnostics import find_malformed_codes
from wardbook.storage.warehouse import Relation, Warehouse

DIMENSIONS = {
    marts.DIM_PATIENT: marts.dim_patient,
    marts.DIM_DIAGNOSIS_CATEGORY: marts.dim_diagnosis_category,
}
_VIEWS = {view.relation: view for view in staging.VIEWS}


class MalformedCodeError(ValueError):
    """Raised when a strict build finds a malformed diagnosis code."""


def _publish_view(warehouse: Warehouse, view: View) -> DataFrame:
    if view.source not in _VIEWS:
        # Reading the table registers it in the session catalog so the view can resolve it.
        warehouse.read(view.source)
    return warehouse.create_view(
        view.relation, view.over_name(warehouse.sql_name(view.source))
    )


def create_view(warehouse: Warehouse, view: View) -> DataFrame:
    """Publish a staging view, creating its upstream views first."""
    if view.source in _VIEWS:
        create_view(warehouse, _VIEWS[view.source])
    return _publish_view(warehouse, view)


def create_views(warehouse: Warehouse) -> dict[Relation, DataFrame]:
    """Publish all staging views."""
    return {view.relation: _publish_view(warehouse, view) for view in staging.VIEWS}


def build_marts(
    warehouse: Warehouse, dimensions: Iterable[Relation] = tuple(DIMENSIONS)
) -> dict[Relation, DataFrame]:
    """Rebuild the fact table and the given dimensions, and return the published tables.

    Dimensions are built from the staged fact files. Nothing is published until all tables are written.
    """
    fact_version = warehouse.stage(
        marts.FCT_ENCOUNTER,
        marts.build_fact_from_raw(warehouse.read(staging.RAW_ENCOUNTERS)),
    )
    staged_versions = {marts.FCT_ENCOUNTER: fact_version}
    staged_versions |= {
        table: warehouse.stage(table, DIMENSIONS[table](fact_version.rows))
        for table in dimensions
    }
    return {
        table: warehouse.publish(table, version)
        for table, version in staged_versions.items()
    }


def build(
    warehouse: Warehouse, strict_codes: bool = False
) -> dict[Relation, DataFrame]:
    """Build all eight models. With ``strict_codes``, malformed diagnosis codes raise instead of mapping to Other."""
    if strict_codes:
        examples = [
            row.icd9_code
            for row in find_malformed_codes(
                warehouse.read(staging.RAW_ENCOUNTERS)
            ).take(5)
        ]
        if examples:
            raise MalformedCodeError(
                f"the raw table holds malformed diagnosis codes, such as {examples}"
            )
    return create_views(warehouse) | build_marts(warehouse)


def open_models(warehouse: Warehouse) -> dict[Relation, DataFrame]:
    """Return the eight models of an existing warehouse, which may have been built by another session."""
    return create_views(warehouse) | {
        table: warehouse.read(table) for table in (marts.FCT_ENCOUNTER, *DIMENSIONS)
    }


def inventory(warehouse: Warehouse, models: Mapping[Relation, DataFrame]) -> DataFrame:
    """Return one row per built model with its schema name, materialization, and row and column counts."""
    return union_all(
        df.agg(
            F.lit(model.name).alias("model_name"),
            F.lit(warehouse.schema_of(model)).alias("schema_name"),
            F.lit("view" if model in _VIEWS else "table").alias("materialization"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
        for model, df in models.items()
    )
