"""Build a data dictionary from catalog metadata, so it matches what analysts see in their tools."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame

from wardbook.operators.reshape import create_local_table
from wardbook.quality import suite
from wardbook.quality.checks import Check
from wardbook.storage.warehouse import Relation, Warehouse

_DICTIONARY_SCHEMA = (
    "model_name string, column_name string, schema_name string, column_position int, data_type string, checks string,"
    " model_description string, column_description string"
)


def build_data_dictionary(
    warehouse: Warehouse,
    models: Iterable[Relation],
    check_suite: Sequence[Check] = suite.ALL_CHECKS,
) -> DataFrame:
    """Return one row per column of the published ``models`` with its position, type, data tests and descriptions."""

    def describe_columns(model: Relation) -> Iterator[tuple]:
        table_name = warehouse.sql_name(model)
        schema_name = warehouse.schema_of(model)
        description = warehouse.spark.catalog.getTable(table_name).description
        for position, field in enumerate(warehouse.spark.table(table_name).schema, 1):
            check_types = sorted(
                check.kind
                for check in check_suite
                if (check.model, check.column) == (model, field.name)
            )
            data_type = field.dataType.simpleString()
            comment = field.metadata.get("comment")
            yield model.name, field.name, schema_name, position, data_type, ",".join(
                check_types
            ) or None, description, comment

    return create_local_table(
        warehouse.spark,
        (row for model in models for row in describe_columns(model)),
        _DICTIONARY_SCHEMA,
    )
