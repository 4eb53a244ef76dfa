from __future__ import annotations

import pytest

from wardbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wardbook.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def few_partitions(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "3"})
