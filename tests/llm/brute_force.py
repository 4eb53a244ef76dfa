"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, compress


def remove_repeats(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the byte spans covered by duplicate windows and the bytes that remain."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded_texts:
        keep_mask = bytearray([1]) * len(data)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                keep_mask[start : start + length] = bytes(length)
        results.append(
            (
                [run.span() for run in re.finditer(b"\0+", keep_mask)],
                bytes(compress(data, keep_mask)),
            )
        )
    return results


def find_maximal_repeats(
    texts: Sequence[str], length: int
) -> set[tuple[int, frozenset]]:
    """Return the length and ``(text index, start)`` occurrences of each left- and right-maximal repeat."""
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= length:
                occurrences[text[start:end]].add((text_index, start))

    def is_diverse(positions: set, offset: int) -> bool:
        return (
            len(
                {
                    texts[n][i + offset] if 0 <= i + offset < len(texts[n]) else (n, i)
                    for n, i in positions
                }
            )
            > 1
        )

    return {
        (len(repeat), frozenset(positions))
        for repeat, positions in occurrences.items()
        if is_diverse(positions, -1) and is_diverse(positions, len(repeat))
    }


def shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def connected_components(
    sets: Mapping[int, set], threshold: Fraction
) -> dict[int, int]:
    """Map each id to the minimum id in its component, linking sets with Jaccard similarity >= ``threshold``."""
    labels = {key: key for key in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if value == high else value for key, value in labels.items()
            }
    return labels


def has_overlap(
    text: str | None,
    item: str | None,
    window: int = 13,
    substitutions: int = 2,
    min_words: int = 8,
) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    if len(item_words) < window:
        window, substitutions = len(item_words), 1
    return len(item_words) >= min_words and any(
        sum(
            a != b
            for a, b in zip(doc_words[i : i + window], item_words[j : j + window])
        )
        <= substitutions
        for i in range(len(doc_words) - window + 1)
        for j in range(len(item_words) - window + 1)
    )
