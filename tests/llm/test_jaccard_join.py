"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    replace_random_words,
)
from wardbook.llm import set_join
from wardbook.llm.jaccard_join import (
    PartEnum,
    near_duplicate_components,
    near_duplicate_pairs,
    remove_near_duplicates,
)

edge_case_texts = st.lists(
    st.sampled_from([*"aA\0é \t\r\x0e", "seven 7", "eight888"])
).map("".join)


@settings(deadline=None, max_examples=500)
@given(
    st.integers(0, 2**32),
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from(
        [
            PartEnum(),
            PartEnum(Fraction(1, 2), parts=4, omitted=2),
            PartEnum(parts=1, omitted=0),
        ]
    ),
)
def test_sets_at_the_threshold_share_a_signature(seed, union_size, split, scheme):
    rng = np.random.default_rng(seed)
    elements = rng.integers(0, 2**64, union_size, np.uint64)
    frequencies = rng.integers(0, 3, union_size, np.uint8)
    diff_size = int(union_size * (1 - scheme.threshold))
    left = slice(round(split * diff_size), None)
    right = slice(union_size - diff_size + round(split * diff_size))
    assert set(scheme.signatures(elements[left], frequencies[left])) & set(
        scheme.signatures(elements[right], frequencies[right])
    )


@settings(deadline=None)
@given(st.lists(edge_case_texts, min_size=2, max_size=4))
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashed = [
        set(elements) for elements in PartEnum(shingle_words=2).sets(pa.array(texts))
    ]
    unhashed = [brute_force.shingles(text, 2) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_hot_signature_is_spread_with_at_least_two_occurrences_per_block():
    signatures = np.array([7] * 1_001 + [8] * 3 + [9])
    _, blocks, _ = set_join._partition_signatures(
        signatures, np.arange(len(signatures)), n_blocks=50
    )
    counts = [Counter(block) for block in blocks.to_pylist()]
    assert sum(counts, Counter()) == {7: 1_001, 8: 3, 9: 1}
    assert all(2 <= block[7] <= 25 and block[8] in (0, 3) for block in counts)


@pytest.mark.parametrize("most_tasks", [2, 7])
def test_shared_signatures_are_independent_of_partitioning(
    spark, monkeypatch, most_tasks
):
    monkeypatch.setattr(set_join, "_TEXT_BYTES_PER_BLOCK", 1)
    monkeypatch.setattr(set_join, "_MOST_TASKS", most_tasks)
    docs_df = create_documents_df(
        spark,
        [
            (n, replace_random_words(generate_text(n % 20, 100), n, 1))
            for n in range(50)
        ],
    )
    single_block_df, partitioned_df = (
        set_join._find_shared_signatures(docs_df, PartEnum(), text_bytes)
        for text_bytes in (0, 6)
    )
    assert (
        partitioned_df.select(F.spark_partition_id()).distinct().count() == most_tasks
    )
    assert sorted(partitioned_df.collect()) == sorted(single_block_df.collect())


def test_dense_clusters_chains_and_boilerplate_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(set_join, "_TILE_SIDE", 16)
    texts = [
        replace_random_words(generate_text(0, 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [texts[3]] * 60
    texts += [
        f"{generate_text(1, 100)} {generate_text(100 + size, size)}"
        for size in range(2, 60)
    ]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = dict(enumerate(map(brute_force.shingles, texts)))
    expected = brute_force.connected_components(shingle_sets, Fraction(4, 5))
    assert 20 < len(set(expected.values())) < 150
    result = near_duplicate_components(
        create_documents_df(spark, enumerate(texts))
    ).collect()
    assert sorted(result) == [
        (doc_id, len(shingle_sets[doc_id]), expected[doc_id]) for doc_id in shingle_sets
    ]


def test_threshold_boundary_normalization_and_edge_case_rows(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:84])),
        (3, " ".join(words[96:])),
        (4, " ".join(words[117:])),
        (5, "Two\tWORDS\n"),
        (6, "two words"),
        (7, "two\x1cwords"),
        (8, "É"),
        (9, "é"),
        (10, ""),
        (11, generate_text(903, 60)),
    ]
    result = {
        tuple(row)
        for row in near_duplicate_components(
            create_documents_df(spark, rows + edge_case_rows())
        ).collect()
    }
    duplicate_of = {2: 1, 6: 5, 902: 11}
    assert result == {
        (doc_id, len(brute_force.shingles(text)), duplicate_of.get(doc_id, doc_id))
        for doc_id, text in rows + edge_case_rows()
    }


def test_finds_all_near_duplicate_pairs_between_distinct_texts(spark):
    texts = [
        replace_random_words(generate_text(seed % 3, 120 + seed), seed, seed % 3)
        for seed in range(45)
    ]
    shingle_sets = enumerate(map(brute_force.shingles, texts))
    pairs = [
        (id_a, id_b, len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    ]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    result = near_duplicate_pairs(
        create_documents_df(spark, [*enumerate(texts), (0, texts[0]), (77, texts[3])])
    ).collect()
    assert len(expected) > 50 and sorted(result) == sorted([*expected, (3, 77, 1.0)])


def test_no_documents(spark):
    docs_df = create_documents_df(spark, [])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (docs_df.columns, [])


def test_rejects_float_threshold():
    with pytest.raises(ValueError, match="Fraction"):
        PartEnum(0.8)
