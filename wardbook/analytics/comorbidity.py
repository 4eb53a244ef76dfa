"""Co-occurring diagnosis code pairs and the clusters they form.

A typical encounter has three codes and therefore three pairs. A placeholder id shared by many rows can accumulate
every code, so pair generation skips the ``min_shared - 1`` duplicated ids with the most codes (the skewed ids).
Counts remain exact: any pair that reaches ``min_shared`` also occurs on another encounter, and a bitmask per code
records which skewed ids contain it.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.code_sets import CODES, build_code_sets
from wardbook.functions import rates, sql
from wardbook.models.marts import OUTCOME_COLUMN
from wardbook.operators.components import connected_components
from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import SizedDataFrame, stash, materialize_with_size

_CODES_PER_BLOCK = 256
_BITSET_WIDTH = 63


class _PairCounts(NamedTuple):
    pairs: DataFrame
    diagnosed_encounters: int


def find_code_pairs(encounters: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return code pairs that co-occur in at least ``min_shared`` encounters, with ``lift`` and readmission counts."""
    pair_counts, total = _count_pairs(encounters, min_shared)
    shared_count = F.col("shared_encounters").cast("double")
    count_a = F.col("encounters_a").cast("double")
    return pair_counts.select(
        "code_a",
        "code_b",
        "shared_encounters",
        "encounters_a",
        "encounters_b",
        (shared_count * total / (count_a * F.col("encounters_b"))).alias("lift"),
        "total_readmissions_30d",
    )


def find_code_clusters(
    encounters: DataFrame,
    min_shared: int = 3,
    support_denominator: int = 2_000,
    min_lift: int = 10,
) -> DataFrame:
    """Cluster diagnosis codes into the connected components of their co-occurrence graph.

    Two codes share an edge when they co-occur in at least ``min_shared`` encounters, with support of at least
    ``1 / support_denominator`` and lift of at least ``min_lift``. Each cluster is labeled with its smallest code.
    """
    pair_counts, total = _count_pairs(encounters, min_shared)
    # Use decimals to keep the products exact where 64-bit integers would overflow.
    shared_count = F.col("shared_encounters").cast("decimal(19, 0)")
    count_a = F.col("encounters_a").cast("decimal(19, 0)")
    meets_thresholds = (shared_count * support_denominator >= total) & (
        shared_count * total >= count_a * F.col("encounters_b") * min_lift
    )
    edges = stash(pair_counts.filter(meets_thresholds).select("code_a", "code_b"))

    endpoints = edges.select(F.explode(F.array("code_a", "code_b")).alias("icd9_code"))
    degrees = endpoints.groupBy("icd9_code").agg(F.count("*").alias("links"))
    members = connected_components(edges, "code_a", "code_b").toDF(
        "icd9_code", "cluster_code"
    )
    cluster_sizes = members.groupBy("cluster_code").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        lookup_join(members, cluster_sizes, ["cluster_code"])
        .join(degrees, "icd9_code")
        .select("icd9_code", "cluster_code", "cluster_size", "links")
    )


def _count_pairs(encounters: DataFrame, min_shared: int) -> _PairCounts:
    """Return counts for pairs in at least ``min_shared`` encounters, and the number of encounters with any code."""
    code_sets = build_code_sets(encounters)
    set_sizes = code_sets.pooled.groupBy("encounter_id", OUTCOME_COLUMN).agg(
        F.count("*").alias("codes")
    )
    skewed_encounters = set_sizes.orderBy(F.desc("codes"), "encounter_id").take(
        min(min_shared - 1, _BITSET_WIDTH)
    )
    skewed_id_bit = F.expr(
        sql.bit_set(f"encounter_id = {row.encounter_id}L" for row in skewed_encounters)
    )
    skewed_readmitted_mask = sum(
        row[OUTCOME_COLUMN] << bit for bit, row in enumerate(skewed_encounters)
    )

    frequent_codes = materialize_with_size(
        code_sets.long_form()
        .groupBy("icd9_code")
        .agg(F.count("*").alias("encounters"), F.bit_or(skewed_id_bit).alias("widest"))
        .filter(F.col("encounters") >= min_shared)
    )
    pooled_codes = lookup_join(
        code_sets.pooled.filter(skewed_id_bit == 0),
        frequent_codes,
        ["icd9_code"],
        "left_semi",
    )
    candidate_pairs = (
        _single_row_pairs(code_sets.single)
        .unionByName(_pooled_pairs(pooled_codes, set_sizes))
        .groupBy("code_a", "code_b")
        .agg(*rates.outcome_totals())
    )

    skewed_pair_mask = F.col("widest_a").bitwiseAND(F.col("widest_b"))
    skewed_readmissions = F.bit_count(
        skewed_pair_mask.bitwiseAND(skewed_readmitted_mask)
    )
    pair_counts = (
        _with_code_counts(candidate_pairs, frequent_codes)
        .withColumn(
            "shared_encounters",
            F.col("total_encounters") + F.bit_count(skewed_pair_mask),
        )
        .withColumn(
            "total_readmissions_30d",
            F.col("total_readmissions_30d") + skewed_readmissions,
        )
        .filter(F.col("shared_encounters") >= min_shared)
    )
    diagnosed_ids = (
        code_sets.single.dropna(how="all", subset=CODES)
        .select("encounter_id")
        .union(set_sizes.select("encounter_id"))
    )
    return _PairCounts(pair_counts, diagnosed_ids.count())


def _single_row_pairs(single_row_codes: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"{col_a}, {col_b}" for col_a, col_b in combinations(CODES, 2)
    )
    return (
        single_row_codes.selectExpr(
            f"stack(3, {stack_args}) AS (one, other)", OUTCOME_COLUMN
        )
        .filter("one IS NOT NULL AND other IS NOT NULL")
        .selectExpr(
            "least(one, other) AS code_a",
            "greatest(one, other) AS code_b",
            OUTCOME_COLUMN,
        )
    )


def _pooled_pairs(pooled_codes: DataFrame, set_sizes: DataFrame) -> DataFrame:
    """Generate code pairs for duplicated ids, salting the self-join to spread ids with many codes across tasks."""
    block_counts = set_sizes.selectExpr(
        "encounter_id", f"1 + codes DIV {_CODES_PER_BLOCK} AS blocks"
    )
    codes = pooled_codes.join(block_counts, "encounter_id")
    salt_expr = "pmod(xxhash64(icd9_code), blocks)"
    all_salts_expr = "explode(sequence(0L, blocks - 1))"
    left = codes.selectExpr(
        "encounter_id", f"{salt_expr} AS block", "icd9_code AS code_a", OUTCOME_COLUMN
    )
    right = codes.selectExpr(
        "encounter_id", f"{all_salts_expr} AS block", "icd9_code AS code_b"
    )
    return (
        left.join(right, ["encounter_id", "block"])
        .filter("code_a < code_b")
        .select("code_a", "code_b", OUTCOME_COLUMN)
    )


def _with_code_counts(pairs: DataFrame, code_counts: SizedDataFrame) -> DataFrame:
    for side in ("a", "b"):
        renamed = code_counts.rows.toDF(
            f"code_{side}", f"encounters_{side}", f"widest_{side}"
        )
        pairs = lookup_join(
            pairs,
            SizedDataFrame(renamed, code_counts.size_in_bytes),
            [f"code_{side}"],
            "inner",
        )
    return pairs
