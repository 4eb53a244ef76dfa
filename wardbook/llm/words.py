"""Vectorized word tokenization and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wardbook.llm.batches import lengths_to_offsets, to_bytes_and_offsets

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Bitmasks that select the first 0 to 8 bytes of a little-endian integer.
_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class DictionaryEncodedWords(NamedTuple):
    """A batch of tokenized texts: the vocabulary, each word's vocabulary index, and each text's word offsets."""

    vocabulary: pa.Array
    numbers: np.ndarray
    borders: np.ndarray

    def per_text(self, vocabulary_values: np.ndarray) -> list[np.ndarray]:
        """Expand one value per vocabulary entry into one array per text, in word order."""
        return np.split(vocabulary_values[self.numbers], self.borders[1:-1])


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    split = pc.ascii_split_whitespace(texts)
    tokens = split.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[split.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Hash each word of each text, tokenized as in :func:`split_words`. Use this when only the hashes are needed.

    Nearly all words fit in 16 bytes; these are read as two 64-bit integers without allocating strings.
    """
    data, offsets = to_bytes_and_offsets(texts)
    padded = np.insert(data, np.append(offsets, [len(data)] * 16), ord(" "))
    is_space = (padded == ord(" ")) | ((padded >= ord("\t")) & (padded <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    hashes = mix64(
        u64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        ^ lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    over_8_idx = np.flatnonzero(lengths > 8)
    second_half = u64_view[starts[over_8_idx] + 8] & _PREFIX_BYTE_MASKS.take(
        lengths[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = mix64(hashes[over_8_idx] ^ second_half)
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    buffer = padded.tobytes()
    spans = zip(starts[over_16_idx].tolist(), ends[over_16_idx].tolist())
    hashes[over_16_idx] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:end]) for start, end in spans), np.uint64
    )
    return np.split(
        hashes, np.searchsorted(starts, offsets[1:-1] + np.arange(1, len(offsets) - 1))
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    as_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``n`` consecutive values."""
    num_ngrams = max(0, len(hashes) - n + 1)
    combined = hashes[:num_ngrams]
    for offset in range(1, n):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_ngrams]
    return combined


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
