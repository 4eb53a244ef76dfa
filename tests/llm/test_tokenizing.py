"""Tests that word-by-word encoding produces the same token IDs as encoding the full text."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from wardbook.llm.tokenizing import (
    TOKENIZER_DIR_ENV_VAR,
    EncodedDocuments,
    encode_documents,
    encode_with_offsets,
    resolve_tokenizer_path,
)

spaces = st.sampled_from(
    [*" \t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u2028\u205f\u3000", "  ", "\n\n"]
)
words = st.sampled_from(
    [*"'.4…©\u0301", "'s", "It", "ΟΔΟΣ", "e\u0301", "İß", "word" * 7, "<|endoftext|>"]
)
texts = st.lists(spaces | words | st.text(max_size=3), max_size=20).map("".join)


@pytest.fixture(scope="module", params=["byte_tokenizer", "word_tokenizer"])
def definition(request) -> str:
    return Path(request.getfixturevalue(request.param)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def encode(definition: str, documents: list[str]) -> EncodedDocuments:
    batch = pa.record_batch({"doc_id": range(len(documents)), "text": documents})
    (encoded,) = encode_documents(iter([batch]), definition, end_id=2)
    return encoded


@settings(deadline=None, max_examples=400)
@given(st.lists(texts, min_size=1, max_size=4))
def test_token_ids_match_full_text_encoding(definition, tokenizer, documents):
    encoded = encode(definition, documents)
    expected = [
        [*encoding.ids, 2]
        for encoding in tokenizer.encode_batch(documents, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in np.split(encoded.ids, encoded.borders[1:-1])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(texts, min_size=1, max_size=4))
def test_offsets_match_reference_tokenizer(definition, tokenizer, documents):
    tokens = encode_with_offsets(documents, definition)
    char_offset = 0
    for text, start, end in zip(
        documents, tokens.borders[:-1], tokens.borders[1:], strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False)
        doc_slice = slice(start, end)
        assert tokens.ids[doc_slice].tolist() == expected.ids
        assert (
            list(
                zip(
                    tokens.starts[doc_slice] - char_offset,
                    tokens.ends[doc_slice] - char_offset,
                )
            )
            == expected.offsets
        )
        char_offset += len(text)


def test_unicode_letter_encoding_matches_reference_tokenizer(definition, tokenizer):
    text = " ".join(
        f"{letter}{letter}x{letter}"
        for letter in map(chr, range(0x600))
        if letter.isalpha()
    )
    assert encode(definition, [text]).ids.tolist() == [*tokenizer.encode(text).ids, 2]


def test_sentence_boundaries_follow_periods_and_precede_newlines(definition):
    encoded = encode(definition, ["", "one. two three\nfour"])
    assert encoded.sentence_ends.tolist() == [3, 5]


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode(tokenizer.to_str(), ["a\nb"]).ids.tolist() == [
        *tokenizer.encode("a\nb").ids,
        2,
    ]


def test_missing_tokenizer_dir_env_var_raises(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        resolve_tokenizer_path("any.json")
