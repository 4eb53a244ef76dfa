"""Check that flagging stored rows and selecting the latest records match plain joins and window functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wardbook.operators import joins, marks, ranking
from wardbook.operators.reshape import create_local_table
from wardbook.storage.scratch import materialize_with_size


@pytest.mark.parametrize(
    ("broadcast_bytes", "lot_count"), [("1000000", 1), ("500", 1), ("250", 2), ("0", 3)]
)
def test_match_flags_equal_plain_join_for_any_batch_count(
    spark, with_settings, tmp_path, broadcast_bytes, lot_count
):
    with_settings(
        {joins.BROADCAST_BYTES_CONF: broadcast_bytes, "spark.wardbook.hotKeyRows": "40"}
    )
    # Write four files with a hot key and null keys; the last file contains none of the lookup keys.
    key_expr = "CASE WHEN id >= 900 THEN id WHEN id % 5 = 0 THEN 7 WHEN id % 5 > 1 THEN id END AS key"
    spark.range(0, 1_200, 1, 4).selectExpr(key_expr, "id").write.parquet(
        path := str(tmp_path / "rows")
    )
    df = spark.read.parquet(path)
    lookup_keys = [None, *range(0, 900, 7), 5_000]
    batches = marks.flag_matches_in_batches(
        df,
        materialize_with_size(
            create_local_table(spark, zip(lookup_keys), "key bigint")
        ),
    )
    assert len(batches) == lot_count
    assert collect_sorted_rows(marks.union_batches(batches)) == [
        (*row, row[0] in lookup_keys) for row in collect_sorted_rows(df)
    ]


@pytest.mark.parametrize("hot_key_rows", ["40", "100000"])
def test_latest_records_are_range_partitioned_by_key(
    spark, with_settings, hot_key_rows
):
    with_settings(
        {"spark.wardbook.hotKeyRows": hot_key_rows, "spark.wardbook.taskRows": "200"}
    )
    df = spark.range(0, 800, 1, 4).selectExpr(
        "IF(id % 2 = 0, 7, id % 101) AS key", "id"
    )
    latest_df = ranking.get_latest_range_partitioned(df, ["key"], ["id"])
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        df.groupBy("key").max("id")
    )
    partition_ids = [
        partition_id
        for _, partition_id in collect_sorted_rows(
            latest_df.select("key", F.spark_partition_id())
        )
    ]
    assert partition_ids == sorted(partition_ids) and len(set(partition_ids)) > 2
