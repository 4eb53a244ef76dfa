"""Encode documents with a ``tokenizers`` vocabulary file, several times faster than encoding each text separately.

BPE tokenizers never merge across word boundaries, and most words in a corpus are repeats. Texts are therefore split
where a word is followed by whitespace or punctuation, and only words missing from the cache are encoded. The token ids
are identical to those from encoding the whole text.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardbook.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    slice_batches,
)
from wardbook.llm.words import GOLDEN_RATIO_64, mix64

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID = np.dtype("<u4")

_SLICE_BYTES = 2**18

# Word cache dimensions. Each slot holds one word shorter than _SLOT_BYTES with at most _SLOT_TOKENS tokens.
_SLOTS, _SLOT_BYTES, _SLOT_TOKENS = 2**20, 24, 10
_KEY_MASKS = (np.tri(_SLOT_BYTES, k=-1, dtype=np.uint8) * 0xFF).view("<u8")
# Code points below this cover the Latin, Greek and Cyrillic letters, none of which combine with adjacent characters.
_END_OF_SIMPLE_LETTERS = 0x0500

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
_IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))
_IS_UTF8_START_BYTE = np.arange(256) & 0xC0 != 0x80
# Second-to-last UTF-8 byte of non-ASCII whitespace: U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])
# If word-by-word and whole-text encoding disagree on this text, the encoder falls back to whole texts.
_PROBE_TEXT = "One  two,\nthree's \n\n4 5.6\tcafé  of the É. e.g., so?! \r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return str(Path(directory) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's contents so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled.

    Tokenizer parallelism is off by default to avoid competing with Spark for cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class EncodedDocuments(NamedTuple):
    """Concatenated token ids of documents, with the offsets of document boundaries and sentence ends."""

    doc_ids: list[int | None]
    ids: np.ndarray
    borders: np.ndarray
    sentence_ends: np.ndarray


def encode_documents(
    batches: Batches, definition: str, end_id: int
) -> Iterator[EncodedDocuments]:
    """Encode ``text`` without special tokens, one slice at a time, and append ``end_id`` to each document."""
    encoder = _get_encoder(definition)
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, text_offsets = to_bytes_and_offsets(batch["text"])
        splits, ids, offsets = encoder.encode(data, text_offsets)
        doc_ends = offsets[np.searchsorted(splits, text_offsets[1:])]

        inner_splits = splits[1:-1]
        sentence_end_idx = (
            np.flatnonzero(
                _IS_SENTENCE_END[data[inner_splits - 1]]
                | (data[inner_splits] == ord("\n"))
            )
            + 1
        )
        n_end_ids_before = np.searchsorted(doc_ends, offsets[sentence_end_idx], "right")
        boundaries = np.append(0, doc_ends + np.arange(1, len(doc_ends) + 1))
        yield EncodedDocuments(
            batch["doc_id"].to_pylist(),
            np.insert(ids, doc_ends, end_id),
            boundaries,
            offsets[sentence_end_idx] + n_end_ids_before,
        )


class TokenizedTexts(NamedTuple):
    """Concatenated token ids, text boundary offsets, and each token's character span in the concatenated texts."""

    ids: np.ndarray
    borders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def encode_with_offsets(texts: Sequence[str], definition: str) -> TokenizedTexts:
    """Encode whole texts with character offsets. Tokens that split a multibyte character each span that character."""
    return _get_encoder(definition).encode_with_offsets(texts)


class _CachedWordEncoder:
    """A tokenizer with a fixed-size, direct-mapped word cache. A new word evicts the entry in its slot."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._model, self._spelling = self._tokenizer.model, _spelling(self._tokenizer)
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).strip()}]+"
            if self._spelling
            else "(?!)"
        )
        self._keys = np.zeros((_SLOTS, _SLOT_BYTES // 8), np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros(
            _SLOTS * _SLOT_TOKENS,
            np.min_scalar_type(max(self._tokenizer.get_vocab().values())),
        )

        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT]).encode()
        splits = _find_word_ends(
            np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
        )
        per_word_ids = [
            token
            for start, end in zip(splits, splits[1:])
            for token in self._encode_word(probe[start:end])
        ]
        self._may_cut = per_word_ids == self._encode_text(probe)

    @cached_property
    def _token_sizes(self) -> np.ndarray | None:
        """The byte length of each token by id, or None unless the tokenizer is byte-level and leaves text unmodified."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if (
            self._tokenizer.normalizer
            or not isinstance(pre_tokenizer, ByteLevel)
            or pre_tokenizer.add_prefix_space
        ):
            return None
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        sizes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        return sizes

    def encode_with_offsets(self, texts: Sequence[str]) -> TokenizedTexts:
        """Encode texts, deriving offsets from byte-level token lengths or falling back to the tokenizer's offsets."""
        if self._token_sizes is not None:
            data, text_offsets = to_bytes_and_offsets(
                pa.array(texts, pa.large_string())
            )
            splits, ids, offsets = self.encode(data, text_offsets)
            byte_offsets = lengths_to_offsets(self._token_sizes[ids])
            if np.array_equal(byte_offsets[offsets], splits):
                cumulative_chars = np.cumsum(_IS_UTF8_START_BYTE[data])
                boundaries = offsets[np.searchsorted(splits, text_offsets)]
                return TokenizedTexts(
                    ids,
                    boundaries,
                    cumulative_chars[byte_offsets[:-1]] - 1,
                    cumulative_chars[byte_offsets[1:] - 1],
                )

        encodings = self._tokenizer.encode_batch(texts, add_special_tokens=False)
        counts = list(map(len, encodings))
        ids = np.array(
            [token for encoding in encodings for token in encoding.ids], TOKEN_ID
        )
        spans = np.array(
            [span for encoding in encodings for span in encoding.offsets], np.int64
        ).reshape(-1, 2)
        text_starts = np.repeat(lengths_to_offsets(list(map(len, texts)))[:-1], counts)
        return TokenizedTexts(ids, lengths_to_offsets(counts), *(spans.T + text_starts))

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the split points, the concatenated token ids, and the token offset of each split point.

        Split points are byte offsets that no token spans, and include all text boundaries.
        """
        splits = (
            _find_word_ends(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        keys = _keys(data, splits)
        slots = (
            reduce(lambda acc, part: mix64(acc * GOLDEN_RATIO_64 + part), keys.T)
            & (_SLOTS - 1)
        ).view(np.int64)
        misses = np.flatnonzero(
            reduce(np.bitwise_or, (self._keys.take(slots, axis=0) ^ keys).T)
        )

        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(keys),
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        new_ids, new_counts = self._encode_all(words.take(misses))
        counts = self._counts[slots].astype(np.int64)
        counts[misses] = new_counts
        offsets = lengths_to_offsets(counts)
        ids = self._ids.take(
            concat_ranges(slots * _SLOT_TOKENS, counts), mode="clip"
        ).astype(TOKEN_ID)
        ids[concat_ranges(offsets[misses], new_counts)] = new_ids

        cacheable = misses[
            (splits[misses + 1] - splits[misses] < _SLOT_BYTES)
            & (new_counts <= _SLOT_TOKENS)
        ]
        target_slots, first_idx = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_idx]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[to_cache],
            counts[to_cache],
        )
        self._ids[concat_ranges(target_slots * _SLOT_TOKENS, counts[to_cache])] = ids[
            concat_ranges(offsets[to_cache], counts[to_cache])
        ]
        return splits, ids, offsets

    def _encode_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count per word."""
        distinct = words.dictionary_encode()
        encode = self._encode_word if self._may_cut else self._encode_text
        id_lists = pa.array(
            map(encode, distinct.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_list(pa.uint32()),
        )
        id_lists = id_lists.take(distinct.indices)
        return id_lists.values.to_numpy(), np.diff(id_lists.offsets.to_numpy())

    def _encode_word(self, word: bytes) -> list[int]:
        """Encode one word. Plain letters skip normalization and pre-tokenization, which cost as much as BPE merging."""
        text = word.decode()
        if self._plain_word.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._encode_text(word)

    def _encode_text(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachedWordEncoder:
    """Return one shared encoder per Python worker, so that its word cache persists across tasks."""
    return _CachedWordEncoder(definition)


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a translation table from a leading space and each simple letter to its normalized, pre-tokenized form.

    Letters that the pre-tokenizer splits off are omitted. The table is empty if it splits off the space or all letters.
    """

    def preprocess_char(prefix: str, character: str) -> str | None:
        text = f"{prefix}{character}a"
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else []
        )
        match = (
            re.fullmatch(f"{prefix}(.*)a", pieces[0][0]) if len(pieces) == 1 else None
        )
        return match and match[1]

    letters = {
        code: preprocess_char("a", chr(code))
        for code in range(_END_OF_SIMPLE_LETTERS)
        if chr(code).isalpha()
    }
    letters, space = {
        code: mapped for code, mapped in letters.items() if mapped
    }, preprocess_char("", " ")
    return {ord(" "): space, **letters} if letters and space is not None else {}


def _keys(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Build a cache key per word: its leading bytes followed by its length, packed into a row of 64-bit integers."""
    padded = np.append(data, np.zeros(_SLOT_BYTES, np.uint8))
    sizes = np.minimum(np.diff(splits), _SLOT_BYTES)
    windows = np.ndarray(len(data), f"V{_SLOT_BYTES}", padded, strides=(1,))
    keys = windows[splits[:-1]].view("<u8").reshape(
        -1, _SLOT_BYTES // 8
    ) & _KEY_MASKS.take(sizes, 0, mode="clip")
    keys[:, -1] |= sizes.view(np.uint64) << 56
    return keys


def _find_word_ends(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    candidates = np.flatnonzero(data[1:] < ord("A")) + 1
    next_byte = data[candidates]
    last_byte = data[candidates - 1]
    second_last_byte = data[np.maximum(candidates - 2, 0)]
    before_space = (
        _IS_SPACE[next_byte]
        & ~_IS_SPACE[last_byte]
        & ~_MAY_BE_MULTIBYTE_SPACE[second_last_byte]
    )
    before_punctuation = _IS_PUNCTUATION[next_byte] & _IS_LETTER[last_byte]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = before_space | before_punctuation
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
