"""Frequent itemset mining over a fixed list of up to 63 items, encoded as bitmasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import rates, sql
from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import union_all
from wardbook.storage.scratch import stash, materialize_with_size


def find_frequent_itemsets(
    baskets: DataFrame, num_items: int, count_cols: Sequence[str], min_support: int
) -> DataFrame:
    """Return each non-empty itemset (``subset``) that meets ``min_support``, with its summed ``count_cols``.

    ``baskets`` has a ``basket`` bitmask and the additive ``count_cols``, the first of which measures support. Each pass
    extends only the frequent itemsets by one item, tracking the higher-indexed items left in their baskets. Identical
    suffixes are merged, so the cost depends on the number of distinct baskets rather than the total.
    """
    projected = baskets.selectExpr("0L AS subset", "basket AS offer", *count_cols)
    frequent_by_size = []
    while True:
        candidates = stash(_extend_itemsets(projected, num_items, count_cols))
        totals = candidates.groupBy("subset").agg(*rates.sum_columns(*count_cols))
        frequent = materialize_with_size(
            totals.filter(F.col(count_cols[0]) >= min_support)
        )
        frequent_by_size.append(frequent.rows)
        if frequent.rows.isEmpty():
            return union_all(frequent_by_size)
        projected = lookup_join(candidates, frequent, ["subset"], "left_semi")


def _extend_itemsets(
    projected: DataFrame, num_items: int, count_cols: Sequence[str]
) -> DataFrame:
    """Extend each itemset by each item in ``offer``. Only higher-indexed items remain, to avoid duplicate itemsets."""
    return (
        projected.filter("offer <> 0")
        .selectExpr("*", f"explode(sequence(0, {num_items - 1})) AS item")
        .filter(sql.has_bit("offer", "item"))
        .selectExpr(
            "subset | shiftleft(1L, item) AS subset",
            "offer & shiftleft(-2L, item) AS offer",
            *count_cols,
        )
        .groupBy("subset", "offer")
        .agg(*rates.sum_columns(*count_cols))
    )
