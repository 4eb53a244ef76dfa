"""Tests for suffix-array deduplication against a brute-force reference that counts every window."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text
from wardbook.llm import repeats, suffix_array
from wardbook.llm.anchors import block_widths, find_anchors
from wardbook.llm.batches import to_bytes_and_offsets


def assert_removal_matches_brute_force(spark, rows, **options) -> None:
    result = repeats.remove_repeats(
        create_documents_df(spark, rows), **options
    ).collect()
    expected = brute_force.remove_repeats(
        [text for _, text in rows], options.get("min_length", 200)
    )
    assert Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result
    ) == Counter(
        (doc_id, len((text or "").encode()), tuple(removed_spans), kept)
        for (doc_id, text), (removed_spans, kept) in zip(rows, expected)
    )


def assert_groups_match_brute_force(spark, texts, min_length) -> None:
    occurrences_by_repeat = defaultdict(list)
    for row in repeats.repeat_groups(
        create_documents_df(spark, enumerate(texts)), min_length
    ).collect():
        occurrences_by_repeat[row.repeat_id, row.length, row.n_places].append(
            (row.doc_id, row.start)
        )
    assert all(
        count == len(set(occurrences)) == len(occurrences)
        for (_, _, count), occurrences in occurrences_by_repeat.items()
    )
    groups = {
        (length, frozenset(occurrences))
        for (_, length, _), occurrences in occurrences_by_repeat.items()
    }
    assert groups == brute_force.find_maximal_repeats(texts, min_length)


def test_lcp_intervals_for_small_array():
    # LCP (longest common prefix) array for the sorted suffixes of "banana".
    assert list(suffix_array.iter_lcp_intervals([1, 3, 0, 0, 2])) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
        (0, 0, 6),
    ]
    assert list(suffix_array.iter_lcp_intervals([])) == []


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=12), max_size=4))
def test_streaming_scan_finds_exactly_the_maximal_repeats(texts):
    occurrences = defaultdict(set)
    prev_bytes = defaultdict(list)
    for doc_id, text in enumerate(map(str.encode, texts)):
        for start in range(len(text)):
            occurrences[text[start:]].add((doc_id, start))
            prev_bytes[text[start:]].append(
                text[start - 1] if start else suffix_array.TEXT_START
            )
    suffixes = sorted(occurrences)
    suffix_stats = (
        (
            suffix,
            len(prev_bytes[suffix]),
            min(prev_bytes[suffix]),
            max(prev_bytes[suffix]),
        )
        for suffix in suffixes
    )
    actual = Counter(
        (
            interval.length,
            frozenset().union(
                *map(occurrences.get, suffixes[interval.first : last + 1])
            ),
        )
        for last, closed_intervals in enumerate(
            suffix_array.iter_left_diverse_intervals(suffix_stats)
        )
        for interval in closed_intervals
        if interval.length
    )
    assert actual == Counter(brute_force.find_maximal_repeats(texts, 1))


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=80), min_size=1, max_size=4), st.integers(8, 30))
def test_each_window_has_one_anchor_shared_by_identical_windows(texts, length):
    data, offsets = to_bytes_and_offsets(pa.array(texts))
    anchors_by_window, starts = defaultdict(set), []
    for _, seed, position, first, end in zip(
        *find_anchors(data, offsets, length, np.empty(0, np.int64))
    ):
        for start in range(first, end - length + 1):
            anchors_by_window[data[start : start + length].tobytes()].add(
                (seed, position - start)
            )
            starts.append(start)
    assert starts == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - length + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@settings(deadline=None)
@given(
    st.text("ab", min_size=100, max_size=200), st.integers(8, 100), st.integers(1, 3)
)
def test_identical_windows_share_anchor_after_each_hot_seed_split(
    passage, length, step
):
    data, offsets = to_bytes_and_offsets(
        pa.array([passage, f"x{passage[7:]}yz", f"{passage[:-9]}x{passage}"])
    )
    hot_seeds = np.empty(0, np.int64)
    for _ in block_widths(length):
        hot_seeds = np.union1d(
            hot_seeds, find_anchors(data, offsets, length, hot_seeds).seed[::step]
        )
        anchors_by_window, starts = defaultdict(set), []
        for _, seed, position, first, end in zip(
            *find_anchors(data, offsets, length, hot_seeds)
        ):
            for start in range(first, end - length + 1):
                assert start <= position < start + length
                anchors_by_window[data[start : start + length].tobytes()].add(
                    (seed, position - start)
                )
                starts.append(start)
        assert starts == [
            start
            for doc_start, doc_end in zip(offsets, offsets[1:])
            for start in range(doc_start, doc_end - length + 1)
        ]
        assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_common_passage_yields_few_candidates_per_document(spark):
    # Synthetic texts: one shared passage surrounded by random hex digits.
    rng = random.Random(0)
    passage = rng.randbytes(200).hex()
    rows = [
        (doc_id, rng.randbytes(80).hex() + passage + rng.randbytes(80).hex())
        for doc_id in range(100)
    ]
    assert repeats._find_candidate_occurrences(
        create_documents_df(spark, rows), 200, crowded=20
    ).count() <= 25 * len(rows)
    assert_removal_matches_brute_force(spark, rows, crowded=20)


def test_removal_handles_boundaries_overlaps_and_edge_cases(spark):
    at_threshold, too_short, split_passage = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    rows = [
        (
            1,
            f"{generate_text(1, 40)}<{at_threshold}>{generate_text(2, 40)}<{too_short[1:]}>",
        ),
        (2, f"({at_threshold})({too_short[1:]})"),
        (3, split_passage),
        (4, split_passage[:100]),
        (5, split_passage[100:]),
        (6, "z" * 201),
        (7, "y" * 200),
        (8, "été " * 3_000),
        (10, "-" * 150_000),
        (11, generate_text(900, 40_000)[60_000:140_000]),
        (9, f"{generate_text(9, 70)} {generate_text(10, 5)} {generate_text(9, 70)}"),
    ]
    assert_removal_matches_brute_force(spark, rows + edge_case_rows())


def test_skew_handling_preserves_result_for_line_in_every_document(spark, as_if_large):
    rng = random.Random(0)
    line = "a line that all of them have"

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(30)))

    rows = [
        (doc_id, generate_noise() + line + generate_noise()) for doc_id in range(300)
    ]
    rows += [(doc_id, rows[0][1]) for doc_id in range(300, 450)]
    assert_removal_matches_brute_force(spark, rows, min_length=40, crowded=10)


def test_groups_are_maximal_and_list_every_occurrence(spark):
    core = "the part that all three have"
    extension = " and two go on together"
    long_passage = generate_text(0, 40).encode().hex()[:160]
    texts = [
        f"1{core}{extension}2",
        f"3{core}{extension}4{long_passage}",
        f"5{core}6",
        f"7{long_passage}8{long_passage}9",
        "ab" * 20,
        "ab" * 20,
    ]
    texts += [
        f"{prefix}{long_passage}{suffix}" for prefix, suffix in ("xy", "xy", "xz", "wy")
    ]
    assert_groups_match_brute_force(spark, texts, 28)


def test_passage_with_many_continuations_is_listed_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_RANKS_PER_LOT", 7)
    texts = [
        f"{'xyz'[n % 3]}a line that all of them have{n % 90:07b}" for n in range(120)
    ]
    assert_groups_match_brute_force(spark, texts, 28)


def test_stripping_repeats_preserves_valid_utf8_and_other_columns(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeat ends inside a character.
    passage = "x" + generate_text(0, 50)
    docs_df = create_documents_df(
        spark, [(1, f"one:{passage}é."), (2, f"two;{passage}è!"), (3, None)]
    )
    result_df = repeats.strip_repeats_from_text(docs_df)
    assert sorted(result_df.select("doc_id", "text").collect()) == [
        (1, "one:."),
        (2, "two;!"),
        (3, None),
    ]
    assert sorted(result_df.drop("text").collect()) == sorted(
        docs_df.drop("text").collect()
    )


def test_accepts_empty_input_and_rejects_too_small_min_length(spark):
    assert repeats.remove_repeats(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 8"):
        repeats.remove_repeats(create_documents_df(spark, []), min_length=7)
