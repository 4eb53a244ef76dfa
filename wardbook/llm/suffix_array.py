"""Find maximal repeats in one bucket of a sorted suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

# Sentinel preceding the first byte of a text. Treated as distinct from every byte and from any other text's start.
TEXT_START = -1


class Repeat(NamedTuple):
    """The ranks of suffixes that share ``left`` bytes of preceding context and a prefix of ``right`` bytes."""

    left: int
    right: int
    ranks: list[int]


def common_prefix(one: bytes, other: bytes) -> int:
    """Return the length of the longest common prefix (LCP) of two byte strings."""
    if one == other:
        return len(one)
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(lcp_array: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield the nodes of the LCP interval tree in post-order as ``(depth, first rank, last rank + 1)``.

    ``lcp_array[i]`` is the LCP length of sorted strings ``i`` and ``i + 1``. A single pass with a stack of open
    intervals finds every maximal run of strings whose LCP is exactly ``depth`` bytes.
    """
    stack = [(-1, 0)]
    for rank, lcp in enumerate([*lcp_array, -1]):
        start_rank = rank
        while lcp < stack[-1][0]:
            depth, start_rank = stack.pop()
            yield depth, start_rank, rank + 1
        if lcp > stack[-1][0]:
            stack.append((lcp, start_rank))


def iter_maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_length: int
) -> Iterator[Repeat]:
    """Yield every left- and right-maximal repeat of at least ``min_length`` bytes, with all its suffixes.

    ``suffixes`` must be sorted, and ``left_contexts`` holds the bytes preceding each one, reversed. LCP intervals are
    already right-maximal. The array omits suffixes that start slightly earlier, so each interval's members are then
    extended left until their preceding bytes differ, by running the same scan over ``left_contexts``.
    """
    lcp_array = list(map(common_prefix, suffixes, suffixes[1:]))
    for right, start_rank, end_rank in iter_lcp_intervals(lcp_array):
        candidates = (
            rank
            for rank in range(start_rank, end_rank)
            if len(left_contexts[rank]) + right >= min_length
        )
        members = sorted(candidates, key=left_contexts.__getitem__)
        sorted_contexts = [left_contexts[rank] for rank in members]
        for left, start, end in iter_lcp_intervals(
            list(map(common_prefix, sorted_contexts, sorted_contexts[1:]))
        ):
            if left + right >= min_length:
                ranks = members[start:end]
                # Members that all fall in one child interval were already reported there, with a longer right match.
                if min(lcp_array[min(ranks) : max(ranks)]) == right:
                    yield Repeat(left, right, ranks)


class LcpInterval(NamedTuple):
    """Suffixes from rank ``first`` that share ``length`` bytes, with their occurrence count and preceding byte range."""

    length: int
    first: int
    n_places: int
    least_before: int
    greatest_before: int

    @property
    def is_left_diverse(self) -> bool:
        return self.n_places > 1 and (
            self.least_before == TEXT_START or self.least_before < self.greatest_before
        )

    def with_child(self, child: LcpInterval) -> LcpInterval:
        return self._replace(
            n_places=self.n_places + child.n_places,
            least_before=min(self.least_before, child.least_before),
            greatest_before=max(self.greatest_before, child.greatest_before),
        )


def iter_left_diverse_intervals(
    suffixes: Iterable[tuple[bytes, int, int, int]],
) -> Iterator[list[LcpInterval]]:
    """For each of the distinct, sorted ``suffixes``, yield the maximal repeats whose rank interval ends at that suffix.

    Each input tuple holds a suffix, its occurrence count, and the minimum and maximum byte preceding its occurrences.
    Only two suffixes and the open intervals are kept in memory, so the stream can be arbitrarily long.
    """
    stack = [LcpInterval(-1, 0, 0, TEXT_START, TEXT_START)]
    for rank, ((suffix, *occurrence_stats), next_entry) in enumerate(
        pairwise(chain(suffixes, [None]))
    ):
        lcp = common_prefix(suffix, next_entry[0]) if next_entry else -1
        stack.append(LcpInterval(len(suffix), rank, *occurrence_stats))
        closed = []
        while lcp < stack[-1].length:
            closed.append(stack.pop())
            if lcp > stack[-1].length:
                stack.append(closed[-1]._replace(length=lcp))
            else:
                stack[-1] = stack[-1].with_child(closed[-1])
        yield [interval for interval in closed if interval.is_left_diverse]
