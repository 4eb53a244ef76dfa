"""A Spark SQL model that can be registered as a catalog view or applied to a DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardbook.storage.warehouse import Relation


@dataclass(frozen=True)
class View:
    """The view ``relation``, defined by a ``query`` with a ``$source`` placeholder for the ``source`` relation."""

    relation: Relation
    source: Relation
    query: str

    def over_name(self, source_name: str) -> str:
        """Render the query against the named table or view."""
        return self.query.replace("$source", source_name)

    def over(self, df: DataFrame) -> DataFrame:
        """Apply the query to a batch or streaming DataFrame that has the source's columns."""
        template = (
            self.query.replace("{", "{{")
            .replace("}", "}}")
            .replace("$source", "{source}")
        )
        return df.sparkSession.sql(template, source=df)
