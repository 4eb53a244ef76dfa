"""Check that skew-resistant operators match naive implementations and spread hot keys across partitions."""

from __future__ import annotations

import random
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_sorted_rows
from wardbook.operators import joins, ranking
from wardbook.operators.components import connected_components
from wardbook.operators.itemsets import find_frequent_itemsets
from wardbook.operators.reshape import create_local_table
from wardbook.operators.timelines import (
    Timelines,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from wardbook.storage import scratch

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how, null_matches):
    df = spark.range(0, 600, 1, 6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = create_local_table(
        spark,
        [(7, "hot"), (None, "null"), (4, "cold"), (5, "unused")],
        "key bigint, label string",
    )
    right_df = lookup_df.withColumnRenamed("key", "theirs")
    expected_df = df.join(
        right_df, F.expr("key <=> theirs" if null_matches else "key = theirs"), how
    ).drop("theirs")
    assert collect_sorted_rows(
        joins.lookup_join(df, lookup_df, ["key"], how, null_matches)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("types", [("int", "bigint"), ("bigint", "int")])
@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_key_rows"),
    [("100000", "40"), ("0", "100000"), ("0", "40")],
)
def test_join_keys_of_different_types_match_with_every_strategy(
    spark, with_settings, types, broadcast_bytes, hot_key_rows
):
    with_settings(
        {
            joins.BROADCAST_BYTES_CONF: broadcast_bytes,
            "spark.wardbook.hotKeyRows": hot_key_rows,
        }
    )
    df = spark.range(0, 1_000, 1, 4).selectExpr(
        f"CAST(IF(id < 900, 7, id) AS {types[0]}) AS key"
    )
    lookup_df = spark.range(950).selectExpr(f"CAST(id AS {types[1]}) AS key")
    assert collect_sorted_rows(joins.lookup_join(df, lookup_df, ["key"], "inner")) == [
        (7,)
    ] * 900 + [(key,) for key in range(900, 950)]


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, as_if_large, with_settings
):
    with_settings(NO_COALESCING)
    df = spark.range(0, 800, 1, 8).selectExpr("IF(id < 799, 7, id) AS key")
    assert (
        largest_task_share(
            joins.lookup_join(df, spark.range(9).selectExpr("id AS key", "id"), ["key"])
        )
        <= 0.5
    )


def test_compressible_table_reports_uncompressed_size(spark):
    assert (
        scratch.materialize_with_size(
            spark.range(1_000).selectExpr("repeat('x', 1000) AS note")
        ).size_in_bytes
        > 10**6
    )


@pytest.mark.parametrize(
    ("table_rows", "is_broadcast"), [(100, True), (100_000, False)]
)
def test_broadcasts_only_tables_within_threshold(
    spark, with_settings, capsys, table_rows, is_broadcast
):
    with_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            joins.BROADCAST_BYTES_CONF: "100000",
        }
    )
    joins.lookup_join(spark.range(10), spark.range(table_rows), ["id"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize("hot_key_rows", ["40", "100000"])
def test_timelines_match_sequential_scan_per_key(spark, with_settings, hot_key_rows):
    with_settings({"spark.wardbook.hotKeyRows": hot_key_rows, **NO_COALESCING})
    rng = random.Random(0)
    # Non-null values are sparse so that many must be carried across several timeline segments.
    rows = sorted(
        (
            rng.choice([1, 1, 1, 2, rng.randrange(100)]),
            event_time,
            rng.choice([event_time, *[None] * 30]),
        )
        for event_time in range(-600, 600)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        timeline = list(group)
        for index, row in enumerate(timeline):
            before = [value for *_, value in timeline[:index] if value is not None]
            after = [value for *_, value in timeline[index + 1 :] if value is not None]
            expected.append(
                (*row, sum(before), sum(after), [None, *before][-1], [*after, None][0])
            )

    value = F.col("value")
    timelines = Timelines.of(
        create_local_table(spark, rows, "key int, at int, value int"), "key", ["at"]
    )
    scanned = timelines.scan(a=sum_before(value), b=sum_after(value)).scan(
        c=last_before(value), d=first_after(value)
    )
    assert_same_rows(collect_sorted_rows(scanned.rows), expected)
    assert (largest_task_share(scanned.rows) < 0.5) == (hot_key_rows == "40")


@pytest.mark.parametrize("row_count", [1_000, 4_000])
def test_timeline_partition_size_stays_bounded_as_input_grows(
    spark, with_settings, row_count
):
    with_settings({"spark.wardbook.taskRows": "200"})
    df = spark.range(row_count).selectExpr("id DIV 2 AS key", "id AS at")
    scanned = Timelines.of(df, "key", ["at"]).scan(
        earlier=sum_before(F.lit(1)), later=sum_after(F.lit(1))
    )
    assert largest_task_share(scanned.rows) * row_count <= 300


def test_global_row_numbers_are_consecutive_across_partitions(spark, with_settings):
    with_settings(NO_COALESCING)
    df = spark.range(500).selectExpr("id % 3 AS size", "id")
    ranked_df = ranking.with_global_row_number(
        df, [F.desc("size"), F.asc("id")], "place"
    )
    sorted_ids = sorted(range(500), key=lambda row_id: (-(row_id % 3), row_id))
    assert collect_sorted_rows(ranked_df.select("place", "id")) == list(
        enumerate(sorted_ids, 1)
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((59, leaf) for leaf in range(50, 59)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
    ]
    actual_df = connected_components(
        create_local_table(spark, edges, "a int, b int"), "a", "b"
    )
    nodes_by_component = {0: range(30), 50: range(50, 60), 70: range(70, 73)}
    assert collect_sorted_rows(actual_df) == [
        (node, component_id)
        for component_id, nodes in nodes_by_component.items()
        for node in nodes
    ]


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    baskets = [(rng.randrange(64), rng.randrange(1, 5)) for _ in range(60)]
    supports = {
        itemset: sum(n for basket, n in baskets if basket & itemset == itemset)
        for itemset in range(1, 64)
    }
    actual_df = find_frequent_itemsets(
        create_local_table(spark, baskets, "basket bigint, stays bigint"),
        6,
        ["stays"],
        20,
    )
    assert collect_sorted_rows(actual_df) == [
        (itemset, support) for itemset, support in supports.items() if support >= 20
    ]


def test_cleanup_removes_only_checkpoints_created_in_context(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    existing_df = scratch.stash(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.short_lived_stashes(spark):
        assert scratch.stash(spark.range(5)).count() == 5
        assert set(checkpoint_dir.iterdir()) > paths_before
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 3


def test_result_is_readable_after_intermediate_checkpoint_cleanup(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = scratch.materialize_with_cleanup(
        spark, lambda: scratch.stash(spark.range(5)).filter("id > 2")
    )
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert collect_sorted_rows(result_df) == [(3,), (4,)]


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_dir(cluster_session)
