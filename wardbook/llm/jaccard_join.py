"""Exact Jaccard self-join on word shingles using PartEnum signatures.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006. Sets are grouped into bands by size,
and within a band the Jaccard threshold bounds the Hamming distance. The shingle domain is partitioned into enough
blocks that similar sets differ by at most ``omitted`` shingles in some block. Each block is split into ``parts``, and
a signature covers all but ``omitted`` of them, so similar sets share at least one of that block's signatures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import (
    Batches,
    map_to_columns,
    slice_batches,
    use_small_batches,
)
from wardbook.llm.corpus import select_clean_text, exclude_documents
from wardbook.llm.set_join import find_similar_groups, find_similar_pairs
from wardbook.llm.words import hash_ngrams, sorted_unique, hash_words
from wardbook.storage.scratch import stash

# Use twice as many blocks as the bound requires, so a set can skip its empty and frequent signatures.
_SPARE_BLOCKS = 2
# Sentinel frequency level for an empty signature, and the rank at which empty signatures begin.
_EMPTY = 255
_NEVER = _EMPTY << 32


@dataclass(frozen=True)
class PartEnum:
    """PartEnum signature scheme over shingles of ``shingle_words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than a shingle yields a single shingle.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    parts: int = 3
    omitted: int = 1

    def __post_init__(self) -> None:
        if not isinstance(self.threshold, Fraction) or not 0 < self.threshold <= 1:
            raise ValueError("threshold must be a Fraction above 0 and at most 1")
        if not 0 <= self.omitted < self.parts:
            raise ValueError("a signature must hold at least one part")

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for hashes in hash_words(pc.ascii_lower(texts)):
            yield sorted_unique(
                hash_ngrams(hashes, min(self.shingle_words, len(hashes)))
            )

    def signatures(self, shingles: np.ndarray, freq_levels: np.ndarray) -> np.ndarray:
        """Return signatures for the set's size band and any larger bands that could contain a similar set."""
        size = len(shingles)
        max_match_size = size * self.threshold.denominator // self.threshold.numerator
        bands = range(size.bit_length(), max_match_size.bit_length() + 1)
        return np.concatenate(
            [
                self._in_band(shingles, freq_levels, band, max_match_size - size)
                for band in bands
            ]
        )

    @cached_property
    def _subsets(self) -> np.ndarray:
        return np.array(
            list(combinations(range(self.parts), self.parts - self.omitted))
        )

    @cached_property
    def _blocks_by_band(self) -> list[int]:
        diff_ratio = 2 * (1 - self.threshold) / (1 + self.threshold)
        return [
            _SPARE_BLOCKS * (math.floor(diff_ratio * 2**band) // (self.omitted + 1) + 1)
            for band in range(64)
        ]

    def _in_band(
        self,
        shingles: np.ndarray,
        freq_levels: np.ndarray,
        band: int,
        max_distance: int,
    ) -> np.ndarray:
        """Return the shortest rarest-first prefix of signatures that, if unmatched, implies over ``max_distance``.

        All sets rank equal signatures identically. One unmatched signature in a block implies one differing shingle,
        and a fully unmatched block implies ``omitted`` more. The prefixes of two similar sets therefore both include
        their first shared signature.
        """
        n_blocks = self._blocks_by_band[band]
        n_subsets = len(self._subsets)
        n_parts = n_blocks * self.parts
        part_ids = ((shingles >> 32) * n_parts >> 32).view(np.int64)
        part_hashes = np.zeros(n_parts, np.uint64)
        levels = np.full(n_parts, _EMPTY, np.uint8)
        np.add.at(part_hashes, part_ids, shingles)
        np.minimum.at(levels, part_ids, freq_levels)

        salts = np.arange(band * n_subsets, (band + 1) * n_subsets, dtype=np.uint64)
        signatures = (
            part_hashes.reshape(self.parts, n_blocks)[self._subsets].sum(axis=1)
            + salts[:, None]
        ).ravel("F")
        levels = levels.reshape(self.parts, n_blocks)[self._subsets].min(axis=1)

        # Rank signatures by frequency level, then block, then subset.
        indices = np.arange(len(signatures)).reshape(n_blocks, n_subsets).T
        ranks = levels.astype(np.int64) << 32 | indices
        diff_ranks = np.concatenate(
            [ranks.min(axis=0), *[ranks.max(axis=0)] * self.omitted]
        )
        cutoff = (
            np.partition(diff_ranks, max_distance)[max_distance]
            if max_distance < len(diff_ranks)
            else _NEVER
        )
        prefix = signatures[ranks.ravel("F") <= min(cutoff, _NEVER - 1)]
        # Sets with too few non-empty signatures may match only on empty ones, so emit one sentinel to represent them.
        return prefix if cutoff < _NEVER else np.append(prefix, salts[:1])


def near_duplicate_components(
    docs: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's minimum id) for each row.

    Two documents share an edge when the Jaccard similarity of their shingle sets meets the threshold. No edge that
    affects connectivity is missed; shingles are compared by 64-bit hash. Null texts and texts without words have no
    shingles or edges. Rows with a null id have no component, and rows with the same id share a component.
    """

    def count_shingles(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield [
                batch["doc_id"],
                [len(shingles) for shingles in scheme.sets(batch["text"])],
            ]

    components = find_similar_groups(docs, scheme)
    with use_small_batches(docs.sparkSession):
        sizes = stash(
            map_to_columns(
                select_clean_text(docs),
                count_shingles,
                "doc_id bigint, n_shingles bigint",
            )
        )
    return sizes.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def near_duplicate_pairs(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Return pairs as ``low``, ``high`` and ``jaccard``; see :func:`wardbook.llm.set_join.find_similar_pairs`."""
    return find_similar_pairs(docs, scheme)


def remove_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Deduplicate ``docs``, keeping rows whose id is null or the minimum in their component, with all columns."""
    return exclude_documents(
        docs, find_similar_groups(docs, scheme).filter("doc_id <> component_id")
    )
