"""Document quality classifier: a support vector machine over naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and Bigrams", ACL 2012. Each text is represented as a set of hashed word n-grams and
word-shape n-grams. Spark counts them by class over all labelled documents, and each binary feature is scaled by its
log-count ratio. The hinge-loss model is then fitted on a bounded sample and calibrated on documents held out from
both steps.

A single feature set for a very long text would saturate the hash space and carry no signal. Texts are therefore split
into equal-length blocks, and counting, fitting and scoring all use the mean over a text's blocks.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.batches import (
    Batches,
    to_bytes_and_offsets,
    map_to_columns,
    ship_library,
    slice_batches,
)
from wardbook.llm.corpus import bounded_sample, clean_text, select_clean_text
from wardbook.llm.linear_svm import SparseRow, fit_hinge_loss, fit_sigmoid, sigmoid
from wardbook.llm.words import (
    hash_strings,
    hash_ngrams,
    mix64,
    sorted_unique,
    split_words,
)
from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import short_lived_stashes, stash, materialize_with_size

THRESHOLD = 0.3
MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_BYTES = 100 * 2**20

_FEATURE_BITS = 18
_N_FEATURES = 2**_FEATURE_BITS
# With at most five n-grams per word, a block fills less than 4% of the hash space.
_BLOCK_WORDS = 2_000
# Fixed-point scale for splitting a document's count across its blocks. Integer sums are order-independent.
_PARTS_OF_A_DOC = 2**24
_SMOOTHING_DOCS = 20
_CALIBRATION_STEP = 5
# If either class has too few calibration documents, convert margins to log-odds with the default slope.
_FEWEST_TO_CALIBRATE, _DEFAULT_SLOPE = 30, 6.0

# Word shapes map each byte to its character class (uppercase, digit or other letter); punctuation is unchanged.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint64)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[[*string.ascii_uppercase.encode()]] = ord("A")
_SHAPE_OF_BYTE[[*string.digits.encode()]] = ord("0")


class QualityModel(NamedTuple):
    """Per-feature log-count ratios, plus the weights and bias that map scaled features to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, blocks: list[np.ndarray]) -> float:
        indices, values = _scale_features(blocks, self.ratios)
        return float(self.weights[indices] @ values) + self.bias


def extract_features(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """Yield each text's feature indices per block: word 1- and 2-grams, and word-shape 1- to 3-grams.

    An n-gram belongs to the block in which it starts. An empty text has one empty block.
    """
    words = split_words(texts)
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    starts, ends = offsets[:-1], offsets[1:]
    first, middle, last = (
        _SHAPE_OF_BYTE[data[pos]] for pos in (starts, (starts + ends) // 2, ends - 1)
    )
    vocab_hashes = hash_strings(words.vocabulary), mix64(
        first << 16 | middle << 8 | last
    )
    for hashes, shapes in zip(*map(words.per_text, vocab_hashes)):
        # Give a word a distinct shape hash when it repeats the previous word.
        shapes[1:][hashes[1:] == hashes[:-1]] *= 3
        ngrams = [
            hashes,
            hash_ngrams(hashes, 2),
            shapes,
            hash_ngrams(shapes, 2),
            hash_ngrams(shapes, 3),
        ]
        n_blocks = -(-len(hashes) // _BLOCK_WORDS) or 1
        boundaries = (len(hashes) * block // n_blocks for block in range(n_blocks + 1))
        blocks = (
            np.concatenate([values[start:end] for values in ngrams])
            for start, end in pairwise(boundaries)
        )
        yield [
            sorted_unique((block >> (64 - _FEATURE_BITS)).astype(np.int32))
            for block in blocks
        ]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    Log-count ratios use all labelled documents except the 20% held out for calibration. Feature indices for at most
    ``max_training_docs`` are collected to the driver to fit and calibrate the weights, and are downsampled if they
    would exceed roughly ``max_training_bytes``. Null labels, labels of missing documents and ids with conflicting
    labels are ignored. Without examples of both classes, every text gets the same score: the smoothed fraction of good
    labels, or 0.5 when there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .select(
            "doc_id",
            "label",
            (F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_STEP)) == 0).alias(
                "calibrates"
            ),
        )
    )
    with short_lived_stashes(docs.sparkSession):
        label_lookup = materialize_with_size(valid_labels)
        ratios = _log_count_ratios(
            lookup_join(
                select_clean_text(docs), label_lookup, ["doc_id"], "inner"
            ).filter("NOT calibrates")
        )
        sampled_labels = F.broadcast(
            bounded_sample(label_lookup.rows, max_training_docs)
        )
        return _fit(
            _collect_features(
                select_clean_text(docs).join(sampled_labels, "doc_id"),
                max_training_bytes,
            ),
            ratios,
            cost,
        )


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return the probability that a row's ``text`` is good. Null or empty texts are scored from the bias alone."""
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        log_odds = [
            broadcast_model.value.log_odds(blocks)
            for batch in batches
            for blocks in extract_features(batch["text"])
        ]
        return pa.array(sigmoid(np.array(log_odds)))

    return score(clean_text())


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row on its text alone. Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    scored = docs.select(
        "doc_id", quality_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def remove_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(quality_score(docs.sparkSession, model) >= threshold)


def _log_count_ratios(labelled_docs: DataFrame) -> np.ndarray:
    """Compute each feature's log ratio of good to bad document frequency. Smoothing shrinks rare features towards 0."""

    def count_features(batches: Batches) -> Iterator[list]:
        # The extra last column holds the document count per class.
        counts = np.zeros((2, _N_FEATURES + 1), np.int64)
        for batch in slice_batches(batches):
            for label, blocks in zip(
                batch["label"].to_pylist(), extract_features(batch["text"])
            ):
                for features in blocks:
                    counts[label][
                        np.append(features, _N_FEATURES)
                    ] += _PARTS_OF_A_DOC // len(blocks)
        nonzero_indices = np.flatnonzero(counts.any(axis=0))
        yield [nonzero_indices, *counts[:, nonzero_indices]]

    partial_counts = map_to_columns(
        labelled_docs, count_features, "feature int, bad bigint, good bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, _N_FEATURES + 1))
    counts[:, totals["feature"].to_numpy()] = (
        totals["bad"].to_numpy(),
        totals["good"].to_numpy(),
    )
    counts /= _PARTS_OF_A_DOC
    class_sizes = counts[:, -1:] + 1
    bad_freq, good_freq = (
        counts[:, :-1] / class_sizes + _SMOOTHING_DOCS / class_sizes.sum()
    )
    return np.log(good_freq / bad_freq).astype(np.float32)


def _collect_features(sample: DataFrame, max_bytes: int) -> pa.Table:
    def featurize(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            features = [
                [block.tobytes() for block in blocks]
                for blocks in extract_features(batch["text"])
            ]
            yield [batch["doc_id"], batch["label"], batch["calibrates"], features]

    featurized = map_to_columns(
        sample,
        featurize,
        "doc_id bigint, label int, calibrates boolean, features array<binary>",
    )
    deduplicated = stash(
        featurized.groupBy("doc_id", "label", "calibrates").agg(
            F.min("features").alias("features")
        )
    )
    blocks = deduplicated.select(F.explode("features").alias("block"))
    total_bytes = blocks.agg(F.sum(F.octet_length("block"))).first()[0] or 1
    sampling_key = F.pmod(F.xxhash64("doc_id", "label"), F.lit(total_bytes))
    return deduplicated.filter(sampling_key < max_bytes).toArrow().sort_by("doc_id")


def _scale_features(blocks: list[np.ndarray], ratios: np.ndarray) -> SparseRow:
    """Average the ratio-scaled block vectors, L2-normalizing each so that long and short blocks are comparable."""
    normalized = [
        values / (np.sqrt(values @ values) or 1) for values in map(ratios.take, blocks)
    ]
    if len(blocks) == 1:
        return blocks[0], normalized[0]
    indices, inverse = np.unique(np.concatenate(blocks), return_inverse=True)
    return indices, (
        np.bincount(inverse, np.concatenate(normalized)) / len(blocks)
    ).astype(np.float32)


def _fit(sample: pa.Table, ratios: np.ndarray, cost: float) -> QualityModel:
    is_good = sample["label"].to_numpy() == 1
    is_calibration = sample["calibrates"].to_numpy()
    features = [
        [np.frombuffer(block.as_buffer(), np.int32) for block in blocks]
        for blocks in sample["features"]
    ]
    if len(set(is_good[~is_calibration])) < 2:
        return QualityModel(
            ratios,
            np.zeros(_N_FEATURES),
            float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1))),
        )

    training_rows = [
        _scale_features(features[i], ratios) for i in np.flatnonzero(~is_calibration)
    ]
    svm = QualityModel(
        ratios,
        *fit_hinge_loss(
            training_rows, np.where(is_good[~is_calibration], 1, -1), _N_FEATURES, cost
        ),
    )
    slope, intercept = _DEFAULT_SLOPE, 0.0
    if np.bincount(is_good[is_calibration], minlength=2).min() >= _FEWEST_TO_CALIBRATE:
        margins = np.array(
            [svm.log_odds(features[i]) for i in np.flatnonzero(is_calibration)]
        )
        slope, intercept = fit_sigmoid(margins, is_good[is_calibration])
    return QualityModel(ratios, slope * svm.weights, slope * svm.bias + intercept)
