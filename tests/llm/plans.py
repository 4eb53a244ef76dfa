"""Test helpers for checking what code submits to Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def no_python_on_executors() -> Iterator[None]:
    """Fail if the block serializes a Python function for the executors, as UDFs, batch maps and RDDs all do."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "pyspark.core.rdd._prepare_for_python_RDD",
            lambda *_: pytest.fail("Python was sent to a task"),
        )
        yield
