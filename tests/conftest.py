from __future__ import annotations

import os
from decimal import Decimal
from pathlib import Path

import pytest

from tests import made_up
from tests.compare import collect_sorted_rows
from wardbook.catalog import QUERIES
from wardbook.session import create_session
from wardbook.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving to expose jobs that depend on the session time zone.
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    """Write a small synthetic dataset with many ties, duplicates, nulls and hot keys, and return its directory."""
    return made_up.write_data_dir(
        tmp_path_factory.mktemp("messy"), made_up.generate_messy_tables(seed=1)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def report(spark, tmp_path_factory):
    """Provide a function that runs a named query on test data and returns sorted rows, rounded to 4 decimals."""

    def run_query(
        name: str, stays=(), where: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        input_dir = made_up.write_data_dir(
            tmp_path_factory.mktemp("rows"), {"diabetic_data": list(stays), **tables}
        )
        rows = collect_sorted_rows(QUERIES[name](spark, input_dir).filter(where))
        return [
            tuple(
                round(float(x), 4) if isinstance(x, float | Decimal) else x for x in row
            )
            for row in rows
        ]

    return run_query


@pytest.fixture
def with_settings(spark):
    """Provide a function that overrides Spark session settings for the rest of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(with_settings):
    """Force the large-data code paths by disabling automatic broadcasts and lowering the hot key threshold."""
    no_broadcasts = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.wardbook.broadcastBytes": "0",
    }
    with_settings({**no_broadcasts, "spark.wardbook.hotKeyRows": "40"})


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root) -> str:
    """Parametrize a test over the realistic sample data directory and the messy one."""
    return (
        str(data_root / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue("messy_dir")
    )
