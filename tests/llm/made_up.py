"""Synthetic text generators and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.reshape import create_local_table

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa é ñu".split()
_COMMON_WORDS = "the of and to in is".split()

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "text_hash",
    "seed",
    "shard",
    "words",
    "score",
    "label",
    "digest",
    "cut",
    "host",
    "_salt",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            ["."] + [""] * 7
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(text: str, seed: int, count: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    ).coalesce(3)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank and very long texts, a duplicate row, a duplicate id and a null id."""
    return [
        (-3, None),
        (-2, ""),
        (-1, " \n\t "),
        (900, generate_text(900, 40_000)),
        (901, generate_text(901, 60)),
        (901, generate_text(901, 60)),
        (902, generate_text(902, 60)),
        (902, generate_text(903, 60)),
        (None, generate_text(904, 60)),
    ]


def sort_by_id(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int | None, str]]:
    """Replace null texts with empty strings, then sort by id (nulls first) and text."""
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    )
