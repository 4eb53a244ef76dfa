"""Test the quality classifier's solver, held-out accuracy and fallback when labels are missing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text
from wardbook.llm import quality, queries
from wardbook.llm.corpus import read_corpus
from wardbook.llm.linear_svm import fit_hinge_loss, fit_sigmoid, sigmoid
from wardbook.operators.reshape import create_local_table


def create_labels_df(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, label int")


def test_solver_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.where(features @ [1, -2, 0] + rng.normal(size=60) > 0.5, 1, -1)
    weights, bias = fit_hinge_loss(
        [(np.arange(3), row) for row in features], labels, 3, 1.0, 1e-7, passes=5_000
    )

    def objective(params: np.ndarray) -> float:
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (features @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-5
        for step in rng.normal(0, 0.02, (500, 4))
    )


def test_calibration_recovers_known_sigmoid_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    assert fit_sigmoid(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scored_df.filter("held_out").collect()
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95
    training_ids = {
        row.doc_id for row in queries.load_training_labels(spark, sample_dir).collect()
    }
    assert training_ids.isdisjoint(row.doc_id for row in held_out)


def test_trains_on_capped_sample_and_scores_edge_case_rows(spark, as_if_large):
    # Every fourth text is deliberately corrupted.
    rows = [
        (
            n,
            (
                generate_text(n, 80)
                if n % 4
                else generate_text(n, 80).upper().replace(" ", "!! ")
            ),
        )
        for n in range(300)
    ]
    docs_df = create_documents_df(spark, rows + edge_case_rows())
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (1, 1),
        (201, None),
        (202, 0),
        (202, 1),
        (None, 0),
        (5_000, 0),
    ]
    model = quality.train_quality_model(
        docs_df, create_labels_df(spark, labels), max_training_docs=100
    )

    scored_rows = quality.score_documents(docs_df, model).collect()
    assert len(scored_rows) == len(rows + edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (-3, -2, -1)}) == 1
    filtered_df = quality.remove_low_quality(
        docs_df.filter(F.col("doc_id").between(200, 900)), model
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(200, 300) if n % 4
    ] + [900]


def test_million_word_documents_are_scored_by_content_not_length(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_corpus(spark, data_dir)
    model = quality.train_quality_model(
        docs_df, queries.load_training_labels(spark, data_dir)
    )
    labelled = (
        docs_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    bad, good = (
        [word for row in labelled if row.quality == label for word in row.text.split()]
        for label in (0, 1)
    )
    assert len(good) >= 10**6
    texts = [good[:20_000], good[: 10**6], (bad * (10**6 // len(bad) + 1))[: 10**6]]
    long_docs_df = create_documents_df(spark, enumerate(map(" ".join, texts)))

    short_good, long_good, long_bad = sorted(
        quality.score_documents(long_docs_df, model).collect()
    )
    assert long_good.score == pytest.approx(short_good.score, abs=0.05)
    assert (short_good.predicted, long_good.predicted, long_bad.predicted) == (1, 1, 0)
    assert sorted(
        quality.remove_low_quality(long_docs_df, model).select("doc_id").collect()
    ) == [(0,), (1,)]


def test_splitting_into_blocks_preserves_all_ngrams(monkeypatch):
    text = pa.array([generate_text(0, 1_000)])
    ((unsplit_features,),) = quality.extract_features(text)
    monkeypatch.setattr(quality, "_BLOCK_WORDS", 7)
    (blocks,) = quality.extract_features(text)
    assert len(blocks) == 143 and set(np.concatenate(blocks)) == set(unsplit_features)


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, marks, expected):
    docs_df = create_documents_df(spark, [(1, "one"), (2, "two"), (3, None)])
    model = quality.train_quality_model(docs_df, create_labels_df(spark, marks))
    assert [
        row.score for row in quality.score_documents(docs_df, model).collect()
    ] == pytest.approx([expected] * 3)
    assert quality.score_documents(docs_df.limit(0), model).collect() == []
