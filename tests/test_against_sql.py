"""Tests that every query with a SQL equivalent returns the same result as its reference SQL."""

from __future__ import annotations

import pytest

from tests import made_up
from tests.compare import assert_matches_sql
from wardbook import plain_sql
from wardbook.catalog import QUERIES

parametrize_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@parametrize_queries
def test_matches_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, plain_sql.load_statement(name)
    )


@parametrize_queries
def test_matches_sql_on_messy_data_with_hot_keys(spark, messy_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, messy_dir), messy_dir, plain_sql.load_statement(name)
    )


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), empty_dir, plain_sql.load_statement(name)
    )
