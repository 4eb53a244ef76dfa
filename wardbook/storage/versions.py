"""Atomic, versioned Parquet writes.

Each write goes to a new directory and becomes visible only once an empty commit marker references it. A write's
manifest may retain earlier directories and files, so appends and merges avoid copying them. A failed job therefore
never leaves a partially written table, and readers of the previous version are unaffected. Nothing is overwritten,
renamed or deleted, which makes the protocol safe on object stores. Assumes a single writer per table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.storage import files

_RETAINED_PARTS_MANIFEST = "_kept"


class MissingTableError(LookupError):
    """Raised when a required table has not been written by an upstream job."""


class Version(NamedTuple):
    """A completed write: a path or glob covering all its files, and a DataFrame that reads them.

    ``parts`` lists its directories and individual files relative to the table root, with its own directory last.
    """

    location: str
    rows: DataFrame
    parts: Sequence[str] = ()

    def file_parts(self) -> set[str]:
        """Return the path of each data file, relative to the table root."""
        return {"/".join(path.split("/")[-2:]) for path in self.rows.inputFiles()}


def source_file_part() -> Column:
    """Return the path of each row's source file, relative to the table root."""
    return F.substring_index("_metadata.file_path", "/", -2)


def folder_of(part: str) -> str:
    return part.partition("/")[0]


class VersionedFolder:
    """A directory of numbered versions. Tables use sequential version numbers and streams use micro-batch IDs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self, df: DataFrame, retained_parts: Sequence[str] = (), suffix: str = ""
    ) -> Version:
        """Write ``df`` to a new directory ending in ``suffix``, as an uncommitted version including ``retained_parts``."""
        dir_name = uuid.uuid4().hex + suffix
        df.write.parquet(f"{self.path}/{dir_name}")
        if retained_parts:
            files.write_bytes(
                self.spark,
                f"{self.path}/{dir_name}/{_RETAINED_PARTS_MANIFEST}",
                "\n".join(retained_parts).encode(),
            )
        return self._version([*retained_parts, dir_name], df.schema)

    def commit(self, version: Version, version_number: int | None = None) -> None:
        """Commit a write as ``version_number``, which defaults to the next in sequence."""
        if version_number is None:
            version_number = max(self.committed(), default=-1) + 1
        files.touch(
            self.spark,
            f"{self.path}/_commits/{version_number:012d}-{version.parts[-1]}",
        )

    def put(self, df: DataFrame, version_number: int) -> DataFrame:
        """Write and commit ``df``, then return the stored rows. If a version is retried, readers see only one attempt."""
        version = self.write(df)
        self.commit(version, version_number)
        return version.rows

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Map committed version numbers to their directories in ascending order, optionally only below ``before``."""
        markers = (
            name.split("-", 1)
            for name in sorted(files.list_names(self.spark, f"{self.path}/_commits"))
        )
        locations = {
            int(number): f"{self.path}/{dir_name}" for number, dir_name in markers
        }
        return {
            number: path
            for number, path in locations.items()
            if before is None or number < before
        }

    def latest(self, before: int | None = None) -> Version | None:
        """Return the latest committed version, including its retained parts, or ``None`` if there is none."""
        locations = list(self.committed(before).values())
        if not locations:
            return None
        return self._version(
            self._parts_of(locations[-1]), self.spark.read.parquet(locations[-1]).schema
        )

    def current(self) -> DataFrame:
        """Read the latest committed version, raising :class:`MissingTableError` if there is none."""
        version = self.latest()
        if version is None:
            raise MissingTableError(f"nothing has been stored in {self.path}")
        return version.rows

    def read_parts(self, parts: Iterable[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def superseded(self) -> list[str]:
        """Return the directories of earlier versions that contain no files referenced by the latest version."""
        dirs_per_version = [
            set(map(folder_of, self._parts_of(location)))
            for location in self.committed().values()
        ]
        return [
            f"{self.path}/{dir_name}"
            for dir_name in set().union(*dirs_per_version)
            if dir_name not in dirs_per_version[-1]
        ]

    def _parts_of(self, location: str) -> list[str]:
        manifest_path = f"{location}/{_RETAINED_PARTS_MANIFEST}"
        retained_parts = (
            files.read_text(self.spark, manifest_path).splitlines()
            if files.exists(self.spark, manifest_path)
            else []
        )
        return [*retained_parts, location.rsplit("/", 1)[1]]

    def _version(self, parts: Sequence[str], schema: StructType) -> Version:
        pattern = parts[0] if len(parts) == 1 else "{" + ",".join(parts) + "}"
        return Version(f"{self.path}/{pattern}", self.read_parts(parts, schema), parts)
