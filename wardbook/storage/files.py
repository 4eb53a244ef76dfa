"""File system helpers built on the Hadoop FileSystem API, so they work on both HDFS and object stores."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.isFile(jvm_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, directory)
    if not fs.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jvm_path)]


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, jvm_path = hadoop_path(spark, path)
    return fs.getContentSummary(jvm_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    fs.create(jvm_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.create(jvm_path, False)) as stream:
        stream.write(content)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, jvm_path = hadoop_path(spark, path)
    with closing(fs.open(jvm_path)) as stream:
        return stream.readAllBytes().decode()


def list_hidden_files(spark: SparkSession, path: str) -> set[str]:
    """Return the names of non-empty files prefixed with ``_`` or ``.`` at, or directly under, a path or glob."""
    fs, jvm_path = hadoop_path(spark, path)
    statuses = [
        *(fs.globStatus(jvm_path) or []),
        *(fs.globStatus(jvm_path.suffix("/[_.]*")) or []),
    ]
    entries = ((status.getPath().getName(), status) for status in statuses)
    return {
        name
        for name, status in entries
        if name.startswith(("_", ".")) and status.isFile() and status.getLen()
    }
