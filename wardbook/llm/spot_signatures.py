"""SpotSigs fingerprints, built from the content words that follow stopwords to favor prose over boilerplate.

See Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web
Collections", SIGIR 2008.
"""

from __future__ import annotations

import base64
import hashlib
import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import Batches, map_to_columns, slice_batches
from wardbook.llm.corpus import clean_text
from wardbook.llm.set_join import find_similar_groups
from wardbook.llm.words import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    sorted_unique,
    split_words,
)

# Articles, forms of "to be" and other stopwords in English, German, French and Spanish.
COMMON_WORDS = (
    "a an the is are was were be of and to in that it for on with",
    "der die das den des ein eine ist sind und von zu mit auf für sich",
    "le la les un une est sont de du et en que pour dans",
    "el los las una es son y del se por con para",
)


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs scheme. A spot is an anchor word followed by ``chain_length`` content words, ``distance`` apart.

    The first word and every word more than ``longest_gap`` words after a stopword are also anchors, so that lists,
    code and other languages produce spots too. Repeated spots count once per occurrence. Case and surrounding
    punctuation are ignored. ``threshold`` is the minimum similarity for two documents to be near duplicates.
    """

    threshold: Fraction = Fraction(4, 5)
    anchors: tuple[str, ...] = tuple(" ".join(COMMON_WORDS).split())
    chain_length: int = 2
    distance: int = 1
    longest_gap: int = 24

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
        is_stopword = pc.is_in(
            normalized, pa.array(self.anchors, normalized.type)
        ).to_numpy(zero_copy_only=False)
        return map(
            self._spots,
            words.per_text(hash_strings(normalized)),
            words.per_text(is_stopword),
        )

    def signatures(
        self, elements: np.ndarray, log_frequencies: np.ndarray
    ) -> np.ndarray:
        """Return prefix-filter signatures for each length partition that could contain a near duplicate.

        The prefix holds the rarest spots, of which any near duplicate must share at least one.
        """
        size = len(elements)
        prefix = elements[
            np.argsort(log_frequencies, kind="stable")[
                : size - math.ceil(self.threshold * size) + 1
            ]
        ]
        partitions = range(
            size.bit_length(), math.floor(size / self.threshold).bit_length() + 1
        )
        return np.concatenate([prefix + partition for partition in partitions])

    def _spots(self, hashes: np.ndarray, is_stopword: np.ndarray) -> np.ndarray:
        positions = np.arange(len(hashes))
        gaps = positions - np.maximum.accumulate(positions * is_stopword)
        is_anchor = (gaps == 0) | (gaps > self.longest_gap)
        content_hashes = np.concatenate(
            [
                hashes[~is_stopword],
                np.zeros(self.chain_length * self.distance, np.uint64),
            ]
        )
        chain_starts = np.cumsum(~is_stopword)[is_anchor]

        spots = hashes[is_anchor]
        for step in range(1, self.chain_length + 1):
            spots = (
                spots * GOLDEN_RATIO_64
                + content_hashes[chain_starts + (step * self.distance - 1)]
            )
        spots.sort()
        occurrence_index = np.arange(len(spots)) - np.searchsorted(spots, spots)
        return np.sort(mix64(spots + occurrence_index.view(np.uint64)))


def to_fingerprint(spots: np.ndarray) -> str:
    """Encode the upper 32 bits of each spot hash, sorted and deduplicated, as a Base64 string."""
    return base64.b64encode(sorted_unique(spots >> 32).astype("<u4").tobytes()).decode()


def jaccard_similarity(
    fingerprint: str, other: str, min_similarity: float = 0.0
) -> float:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_similarity``.

    Two empty fingerprints have similarity 1. Length and prefix filters run before the full set intersection.
    """
    if fingerprint == other:
        return 1.0
    small, large = sorted(
        (
            np.frombuffer(base64.b64decode(encoded), "<u4")
            for encoded in (fingerprint, other)
        ),
        key=len,
    )
    min_overlap = math.floor(min_similarity * len(large))
    if len(small) < min_overlap or not _intersection_size(
        small[: len(small) - min_overlap + 1], large[: len(large) - min_overlap + 1]
    ):
        return 0.0
    overlap = _intersection_size(small, large)
    similarity = overlap / (len(small) + len(large) - overlap)
    return similarity if similarity >= min_similarity else 0.0


def compute_fingerprints(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    min_similarity: float = 0.02,
    scheme: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``n_spots``, ``n_chars`` and ``sha256`` for the text in each row of ``docs``.

    Each text column ``c`` in ``compare_with`` adds the same four values as ``c_fingerprint`` etc., plus ``near_c``, its
    :func:`jaccard_similarity` to ``text``. Identical texts have identical fingerprints; null texts and texts without
    words have empty ones. Rows are processed independently, so duplicate rows and null or duplicate ids pass through.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            texts = pa.concat_arrays(
                [batch[name] for name in ("text", *compare_with)]
            ).dictionary_encode()
            fingerprints = _fingerprint_batch(texts.dictionary, scheme).take(
                texts.indices
            )
            base, *others = (
                fingerprints.slice(start, len(batch))
                for start in range(0, len(texts), len(batch))
            )
            columns = [batch["doc_id"], *base.columns]
            for other in others:
                pairs = zip(
                    base["fingerprint"].to_pylist(), other["fingerprint"].to_pylist()
                )
                columns += [
                    *other.columns,
                    [jaccard_similarity(*pair, min_similarity) for pair in pairs],
                ]
            yield columns

    schema_template = (
        "{0}fingerprint string, {0}n_spots bigint, {0}n_chars bigint, {0}sha256 string"
    )
    comparison_schemas = [
        f"{schema_template.format(f'{name}_')}, near_{name} double"
        for name in compare_with
    ]
    text_columns = [clean_text(name).alias(name) for name in ("text", *compare_with)]
    cleaned_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), *text_columns
    )
    return map_to_columns(
        cleaned_docs,
        fingerprint_batches,
        ", ".join(["doc_id bigint", schema_template.format(""), *comparison_schemas]),
    )


def find_near_duplicate_groups(
    docs: DataFrame, scheme: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the minimum id in its connected component of near duplicates.

    Only documents that share a rare spot within a length partition are compared, with no false negatives. Texts
    without words are singletons, null ids get a null component, and rows with the same id get the same component.
    """
    joined = docs.select("doc_id").join(
        find_similar_groups(docs, scheme), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _fingerprint_batch(texts: pa.Array, scheme: SpotSigs) -> pa.RecordBatch:
    spots = list(scheme.sets(texts))
    return pa.record_batch(
        {
            "fingerprint": [to_fingerprint(text_spots) for text_spots in spots],
            "n_spots": [len(text_spots) for text_spots in spots],
            "n_chars": pc.utf8_length(texts),
            "sha256": [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts],
        }
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]))
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
