"""Tests for SpotSigs fingerprints against a word-by-word brute-force reference."""

from __future__ import annotations

import hashlib
import string
from collections import Counter
from fractions import Fraction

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
from wardbook.llm.spot_signatures import (
    SpotSigs,
    compute_fingerprints,
    jaccard_similarity,
    find_near_duplicate_groups,
    to_fingerprint,
)

sentences = st.lists(
    st.sampled_from("the The of, cat dog. (bird) fish É é".split()), max_size=40
).map(" ".join)


def brute_force_spot_signatures(text: str, scheme: SpotSigs) -> set[tuple]:
    words = [word.strip(string.punctuation).lower() for word in text.split()]
    signature_counts, last_anchor_index = Counter(), 0
    for index, word in enumerate(words):
        last_anchor_index = index if word in scheme.anchors else last_anchor_index
        if index == last_anchor_index or index - last_anchor_index > scheme.longest_gap:
            content_words = [
                token for token in words[index + 1 :] if token not in scheme.anchors
            ]
            signature_counts[
                (
                    word,
                    *content_words[scheme.distance - 1 :: scheme.distance][
                        : scheme.chain_length
                    ],
                )
            ] += 1
    return {
        (signature, occurrence)
        for signature, count in signature_counts.items()
        for occurrence in range(count)
    }


@settings(deadline=None, max_examples=300)
@given(
    sentences, sentences, sentences, st.sampled_from([0.0, 0.3, 0.8]), st.integers(1, 2)
)
def test_pruned_jaccard_similarity_is_exact_at_or_above_threshold(
    prefix, left_suffix, right_suffix, threshold, distance
):
    scheme = SpotSigs(distance=distance, longest_gap=3)
    texts = [f"{prefix} {left_suffix}", f"{prefix} {right_suffix}"]
    left, right = (brute_force_spot_signatures(text, scheme) for text in texts)
    exact = len(left & right) / len(left | right) if left | right else 1.0
    actual = jaccard_similarity(
        *map(to_fingerprint, scheme.sets(pa.array(texts))), threshold
    )
    assert actual == pytest.approx(exact if exact >= threshold else 0.0)


def test_fingerprints_tolerate_edits_and_handle_edge_cases(spark):
    rows = [
        (1, generate_text(0, 400)),
        (2, f"{generate_text(0, 300)} {generate_text(1, 100)}"),
        (3, generate_text(2, 400)),
        *edge_case_rows(),
    ]
    result = compute_fingerprints(
        create_documents_df(spark, rows).withColumn("other", F.lit(rows[0][1])),
        ["other"],
    ).collect()
    assert Counter((row.doc_id, row.n_chars, row.sha256) for row in result) == Counter(
        (doc_id, len(text or ""), hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in rows
    )
    by_id = {row.doc_id: row for row in result}
    assert (
        by_id[1].fingerprint == by_id[3].other_fingerprint and by_id[1].near_other == 1
    )
    assert 0.45 < by_id[2].near_other < 0.75 and by_id[3].near_other == 0
    assert [by_id[doc_id].fingerprint for doc_id in (-3, -2, -1)] == ["", "", ""]
    assert compute_fingerprints(create_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    texts = [
        replace_random_words(generate_text(seed % 5, 190 + seed), seed, seed % 14)
        for seed in range(70)
    ] + ["", ""]
    signatures_by_doc = {
        doc_id: brute_force_spot_signatures(text, SpotSigs())
        for doc_id, text in enumerate(texts)
    }
    expected = brute_force.connected_components(signatures_by_doc, Fraction(4, 5))
    assert 7 < len(set(expected.values())) < len(texts)
    assert (
        dict(
            find_near_duplicate_groups(
                create_documents_df(spark, enumerate(texts))
            ).collect()
        )
        == expected
    )
