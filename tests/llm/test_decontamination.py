"""Test spaced-seed decontamination against brute-force window comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.made_up import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    replace_random_words,
)
from tests.llm.plans import no_python_on_executors
from wardbook.llm.decontamination import (
    SpacedSeeds,
    flag_contamination,
    find_overlaps,
    remove_contaminated,
)
from wardbook.operators.reshape import create_local_table


def create_benchmark_df(spark, texts):
    return with_conflicting_columns(
        create_local_table(spark, enumerate(texts), "item_id bigint, text string")
    )


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    words = [f"w{i}" for i in range(13)]
    edits = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join("other" if i in edit else word for i, word in enumerate(words))
        for edit in edits
    ]
    with no_python_on_executors():
        result = flag_contamination(
            create_documents_df(spark, enumerate(texts)),
            create_benchmark_df(spark, [" ".join(words)]),
        ).collect()
    assert {row.doc_id: row.contaminated for row in result} == {
        n: len(edit) == 2 for n, edit in enumerate(edits)
    }


def test_short_items_tolerate_one_substitution_but_not_two(spark):
    items, cases = [
        [f"i{length}w{i}" for i in range(length)] for length in range(8, 13)
    ], []
    for words in items:
        for edit in (
            edit
            for count in range(3)
            for edit in combinations(range(len(words)), count)
        ):
            edited = " ".join(
                "other" if i in edit else word for i, word in enumerate(words)
            )
            cases += [
                (edited, len(edit) < 2),
                (
                    f"{generate_text(1, 9)} {edited} {generate_text(2, 9)}",
                    len(edit) < 2,
                ),
            ]
        cases += [(" ".join(words[1:]), False), (" ".join(words[:-1]), False)]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    with no_python_on_executors():
        result = sorted(
            flag_contamination(
                docs_df, create_benchmark_df(spark, map(" ".join, items))
            ).collect()
        )
    assert [row.contaminated for row in result] == [expected for _, expected in cases]


def test_custom_seeds_match_very_short_items(spark):
    seeds = SpacedSeeds(min_item_words=3, short_masks=("111",), short_substitutions=0)
    docs_df = create_documents_df(spark, enumerate(["x a b c x", "x a b x"]))
    items_df = create_benchmark_df(spark, ["a b c"])
    assert find_overlaps(docs_df, items_df, seeds).collect() == [(0, 0, 1, 0, 3)]


def test_edited_excerpts_and_short_items_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    items = [
        generate_text(1, 30),
        generate_text(2, 10),
        generate_text(3, 7),
        generate_text(1, 30),
        None,
        "",
    ]
    texts = []
    for seed in range(150):
        excerpt = " ".join(items[seed % 3].split()[rng.choice([0, 0, 1, 5]) :])
        edited = replace_random_words(
            excerpt, seed, rng.randrange(len(excerpt.split()) // 3 + 1)
        )
        texts.append(
            f"{generate_text(100 + seed, seed % 4)} {edited.upper()} {generate_text(300 + seed, seed % 5)}"
        )
    clean_ids = [
        n
        for n, text in enumerate(texts)
        if not any(brute_force.has_overlap(text, item) for item in items)
    ]
    assert 50 < len(clean_ids) < 130
    docs_df = create_documents_df(spark, enumerate(texts))
    clean_df = remove_contaminated(docs_df, create_benchmark_df(spark, items))
    assert (clean_df.columns, sorted(row.doc_id for row in clean_df.collect())) == (
        docs_df.columns,
        clean_ids,
    )


def test_reports_overlap_positions_for_edge_case_rows(spark):
    items = [
        " ".join(generate_text(900, 40_000).split()[-20:]),
        f"first second {generate_text(901, 15)}",
        generate_text(904, 13),
    ]
    overlaps_df = find_overlaps(
        create_documents_df(spark, edge_case_rows()), create_benchmark_df(spark, items)
    )
    assert set(overlaps_df.collect()) == {
        (900, 0, 39_980, 0, 20),
        (901, 1, 0, 2, 15),
        (None, 2, 0, 0, 13),
    }


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(1, 20))])
    items_df = create_benchmark_df(spark, [generate_text(1, 20)])
    assert flag_contamination(docs_df, items_df.limit(0)).collect() == [
        (1, False, 0, 0, None)
    ]
    assert flag_contamination(docs_df.limit(0), items_df).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(masks=("1111111",))
    with pytest.raises(ValueError, match="no mask survives"):
        SpacedSeeds(short_masks=("11111",))
