"""Find benchmark passages in training documents even when single words were replaced, with built-in functions only.

A spaced seed hashes the words under the ones of a mask and ignores those under its zeros (Ma, Tromp and Li,
"PatternHunter", 2002). Wherever a window differs in few enough words, one of the masks fits between the differences.
So a join of the seeds misses no overlap, and comparing the words around each hit lets no false one through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import sql
from wardbook.llm.corpus import clean_text, split_words, exclude_documents
from wardbook.operators.joins import lookup_join
from wardbook.operators.reshape import with_column_evaluated_once
from wardbook.storage.scratch import (
    stash,
    materialize_with_size,
    materialize_with_cleanup,
)

# The benchmark's seeds are screened through a bitmap of at most 2^20 words of 64 bits, whatever its size.
_BITMAP_WORD = "shiftrightunsigned(seed, 44)"
_BITMAP_BIT = "shiftleft(1L, CAST(seed & 63 AS INT))"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """What counts as an overlap, and the masks that find it.

    An overlap is a ``window`` of words that agree but for ``substitutions``. A shorter item is a window of its own
    length, which must agree but for ``short_substitutions`` and is found by the ``short_masks``. One of fewer than
    ``min_item_words`` words is too common a phrase to count. Masks that could miss an overlap are refused.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")
    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    short_masks: tuple[str, ...] = ("111111", "1101111", "1111011")
    short_substitutions: int = 1

    def __post_init__(self) -> None:
        if self.reach + self.window > 63:
            raise ValueError(
                "the words around a hit must fit into 63 bits; choose a shorter window"
            )
        self._refuse_misses(self.masks, self.window, self.substitutions)
        for length in range(self.min_item_words, self.window):
            self._refuse_misses(self.short_masks, length, self.short_tolerance)

    @property
    def reach(self) -> int:
        """How many words before a seed a window that holds it can start."""
        return self.window - min(
            [*map(len, self.masks), *(len(mask) + 1 for mask in self.short_masks)]
        )

    @property
    def short_tolerance(self) -> int:
        """How many words of a short item may differ: never more than of a whole window."""
        return min(self.short_substitutions, self.substitutions)

    def _refuse_misses(
        self, masks: Sequence[str], length: int, substitutions: int
    ) -> None:
        for replaced in combinations(range(length), substitutions):
            if not any(self._fits(mask, length, set(replaced)) for mask in masks):
                raise ValueError(
                    f"no mask survives substitutions at the positions {replaced} of {length} words"
                )

    @staticmethod
    def _fits(mask: str, length: int, replaced: set[int]) -> bool:
        shifts = range(length - len(mask) + 1)
        return any(
            replaced.isdisjoint(shift + offset for offset in _mask_offsets(mask))
            for shift in shifts
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The verified overlaps of documents with the items (``item_id``, ``text``) of a benchmark.

    There is one row for each way to align an item with a document: ``doc_id``, ``item_id``, ``doc_start``,
    ``item_start`` and ``n_words``, from the first verified seed to the end of the last. Words are runs of letters and
    digits, compared in lower case. Null and empty texts overlap with nothing, and repeated rows change nothing.
    """

    def compute() -> DataFrame:
        texts = benchmark.select("item_id", "text").distinct()
        is_short = F.size(split_words(clean_text())).between(
            seeds.min_item_words, seeds.window - 1
        )
        # Documents are hashed under the short masks only if some item needs them.
        masks = (
            seeds.masks
            if benchmark.filter(is_short).isEmpty()
            else (*seeds.masks, *seeds.short_masks)
        )
        item_seeds = _extract_seeds(texts, "item_id", masks).filter(
            f"size(words) >= {min(seeds.min_item_words, seeds.window)}"
            f" AND (size(words) < {seeds.window}) = (mask >= {len(seeds.masks)})"
        )
        items = materialize_with_size(
            item_seeds.selectExpr(
                "seed",
                "item_id",
                "position AS item_position",
                "size(words) AS item_words",
                _context_words_expr(seeds, "theirs"),
            )
        )
        bitmap = items.rows.groupBy(F.expr(f"{_BITMAP_WORD} AS word")).agg(
            F.expr(f"bit_or({_BITMAP_BIT}) AS bits")
        )
        may_hit = F.expr(f"{_BITMAP_WORD} = word AND (bits & {_BITMAP_BIT}) <> 0")
        screened = _extract_seeds(docs, "doc_id", masks).join(
            F.broadcast(bitmap), may_hit, "left_semi"
        )
        candidates = stash(
            screened.selectExpr(
                "seed", "doc_id", "position", "mask", _context_words_expr(seeds, "ours")
            )
        )

        span = f"{sql.array(map(len, masks))}[mask]"
        return (
            _verify_hits(lookup_join(candidates, items, ["seed"], "inner"), seeds)
            .groupBy("doc_id", "item_id", F.expr("position - item_position AS shift"))
            .agg(
                F.min("position").alias("doc_start"),
                F.min("item_position").alias("item_start"),
                F.expr(f"max(position + {span}) - min(position) AS n_words"),
            )
            .drop("shift")
        )

    return materialize_with_cleanup(docs.sparkSession, compute)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``contaminated``, ``n_items``, and the longest overlap with its item.

    Rows that share an id, or lack one, count as one document. With an empty benchmark all documents are clean.
    """
    longest = F.max(F.struct("n_words", "item_id"))
    overlaps = (
        find_overlaps(docs, benchmark, seeds)
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"))
    )
    found = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), longest.alias("longest")
    )
    return lookup_join(
        docs.select("doc_id"), found, ["doc_id"], null_matches=True
    ).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "CAST(coalesce(longest.n_words, 0) AS BIGINT) AS longest_overlap_words",
        "longest.item_id AS longest_overlap_item",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that overlap with no item of the benchmark."""
    return exclude_documents(docs, find_overlaps(docs, benchmark, seeds))


def _extract_seeds(texts: DataFrame, key: str, masks: Sequence[str]) -> DataFrame:
    """The ``seed`` of each ``mask`` at each ``position`` where it fits, beside the text's hashed ``words``."""
    hashed_words = F.transform(split_words(clean_text()), lambda word: F.xxhash64(word))
    hashes = []
    for number, mask in enumerate(masks):
        under_mask = ", ".join(
            f"words[position + {offset}]" for offset in _mask_offsets(mask)
        )
        hashes.append(
            f"IF(position + {len(mask)} <= size(words), xxhash64({number}, {under_mask}), NULL)"
        )
    return (
        with_column_evaluated_once(texts.select(key, "text"), "words", hashed_words)
        .selectExpr(key, "words", "posexplode(words) AS (position, first_word)")
        .selectExpr(
            key,
            "words",
            "position",
            f"posexplode(array({', '.join(hashes)})) AS (mask, seed)",
        )
        .filter("seed IS NOT NULL")
    )


def _context_words_expr(seeds: SpacedSeeds, name: str) -> str:
    """The words of all windows that can hold the seed at ``position``; null beyond the text."""
    words = ", ".join(
        f"get(words, position + {offset})"
        for offset in range(-seeds.reach, seeds.window)
    )
    return f"array({words}) AS {name}"


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """The hits that lie in an overlap."""
    places = range(seeds.reach + seeds.window)
    equal = sql.bit_set(
        f"(ours[{place}] = theirs[{place}]) <=> TRUE" for place in places
    )
    item_start = f"{seeds.reach} - item_position"
    whole = f"get(ours, {item_start}) IS NOT NULL AND get(ours, {item_start} + item_words - 1) IS NOT NULL"
    tests = [
        f"(item_words < {seeds.window} AND bit_count(equal) >= item_words - {seeds.short_tolerance} AND {whole})"
    ]
    for first in range(seeds.reach + 1):
        last, window_bits = first + seeds.window - 1, (2**seeds.window - 1) << first
        inside = " AND ".join(
            f"{side}[{end}] IS NOT NULL"
            for side in ("ours", "theirs")
            for end in (first, last)
        )
        tests.append(
            f"(bit_count(equal & {window_bits}L) >= {seeds.window - seeds.substitutions} AND {inside})"
        )
    return with_column_evaluated_once(hits, "equal", F.expr(equal)).filter(
        " OR ".join(tests)
    )
