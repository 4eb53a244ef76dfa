"""Sample suffixes for a sparse suffix array using minimizers, so that no long repeat is missed.

Each window of ``window_length`` bytes selects an *anchor*: the start of its *seed* (minimizer), the substring one third
as long as the window with the smallest hash (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Selection depends only on the window's bytes, so identical windows select the same seed at the same
offset. Adjacent windows usually share an anchor, and the bytes they cover form the anchor's *context*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from wardbook.llm.batches import concat_ranges
from wardbook.llm.words import GOLDEN_RATIO_64, mix64

MIN_WINDOW_LENGTH = _WORD = 8

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_BLOCKS_PER_SPLIT = 5

# Batch sizes for hashing windows and copying contexts, to limit memory use on long texts.
_WINDOWS_AT_ONCE, _CONTEXTS_AT_ONCE = 2**16, 2**14


class Anchors(NamedTuple):
    """Parallel arrays of anchors in text order: text index, seed hash, and offsets into the concatenated texts."""

    text: np.ndarray
    seed: np.ndarray
    position: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray

    def take(self, indices: np.ndarray | slice) -> Anchors:
        return Anchors(*(values[indices] for values in self))

    def with_contexts(self, data: np.ndarray) -> Iterator[tuple[Anchors, list[bytes]]]:
        """Yield batches of anchors together with their context bytes."""
        content = data.tobytes()
        for batch_start in range(0, len(self.text), _CONTEXTS_AT_ONCE):
            batch = self.take(slice(batch_start, batch_start + _CONTEXTS_AT_ONCE))
            yield batch, [
                content[start:end]
                for start, end in zip(
                    batch.context_start.tolist(), batch.context_end.tolist()
                )
            ]


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window_length: int, hot_seeds: np.ndarray
) -> Anchors:
    """Return the anchors of all windows that lie entirely within one of the concatenated texts.

    Windows whose seed is in ``hot_seeds``, which must be sorted, are split into blocks with longer seeds. Blocks that
    are still hot are split again, down to single windows. This reduces skew by spreading the windows around a very
    common line over many buckets, while identical windows still share a bucket and those inside a common passage stay
    together.
    """
    window_counts = np.maximum(np.diff(offsets) - window_length + 1, 0)
    if not window_counts.any():
        return Anchors(*np.empty((len(Anchors._fields), 0), np.int64))

    # View the eight bytes starting at each position as a uint64.
    words = np.ndarray(len(data) - _WORD + 1, "<u8", data, strides=(1,))
    seed_length = _seed_length(window_length)
    change_points, minimizer_positions = _select_minimizers(
        words, seed_length, window_length
    )

    window_ends = offsets[:-1] + window_counts
    boundaries = np.union1d(change_points, np.concatenate([offsets, window_ends]))
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_indices]
    text_indices = text_indices[in_bounds]
    run_starts = boundaries[:-1][in_bounds]
    run_ends = boundaries[1:][in_bounds]
    positions = minimizer_positions[
        np.searchsorted(change_points, run_starts, "right") - 1
    ]
    anchors = Anchors(
        text_indices,
        _hash_at(words, positions, seed_length),
        positions,
        run_starts,
        run_ends - 1 + window_length,
    )

    for width in block_widths(window_length):
        is_hot = hot_seeds.searchsorted(anchors.seed) < hot_seeds.searchsorted(
            anchors.seed, "right"
        )
        if not is_hot.any():
            break
        anchors = _split_hot_anchors(anchors, is_hot, words, window_length, width)
    return anchors


def block_widths(window_length: int) -> list[int]:
    """Return the maximum number of windows per anchor after each split of a hot anchor. The last width is 1."""
    widths = [1]
    while (
        widths[0] * _BLOCKS_PER_SPLIT * 2
        <= window_length - _seed_length(window_length) + 1
    ):
        widths.insert(0, widths[0] * _BLOCKS_PER_SPLIT)
    return widths


def _seed_length(window_length: int) -> int:
    return max(_WORD, window_length // 3)


def _select_minimizers(
    words: np.ndarray, seed_length: int, window_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the windows where the minimizer position changes, and the new positions."""
    results, prev_position = [], -1
    for batch_start in range(0, len(words) + _WORD - window_length, _WINDOWS_AT_ONCE):
        batch = words[
            batch_start : batch_start + _WINDOWS_AT_ONCE + window_length - _WORD
        ]
        hashes = _sliding_window_reduce(
            batch,
            _WORD,
            seed_length,
            lambda left, right: (left ^ (left >> 29)) * GOLDEN_RATIO_64 + right,
        )
        # Pack the position into the low 32 bits so that ties on the minimum hash resolve to the leftmost seed.
        packed = (hashes * GOLDEN_RATIO_64) & ~_LOW_32_BITS_MASK | np.arange(
            batch_start, batch_start + len(hashes), dtype=np.uint64
        )
        positions = (
            _sliding_window_reduce(
                packed, 1, window_length - seed_length + 1, np.minimum
            )
            & _LOW_32_BITS_MASK
        ).view(np.int64)
        change_points = np.flatnonzero(
            np.append(positions[0] != prev_position, positions[1:] != positions[:-1])
        )
        results.append((change_points + batch_start, positions[change_points]))
        prev_position = positions[-1]
    return tuple(map(np.concatenate, zip(*results)))


def _sliding_window_reduce(
    values: np.ndarray, span: int, target_span: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``target_span`` positions by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_at(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), length, np.uint64)
    for offset in [*range(0, length - _WORD, _WORD), length - _WORD]:
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes.view(np.int64)


def _split_hot_anchors(
    anchors: Anchors,
    is_hot: np.ndarray,
    words: np.ndarray,
    window_length: int,
    width: int,
) -> Anchors:
    """Split hot anchors into blocks of ``width`` windows, each seeded by the substring common to a full block.

    Blocks are counted backwards from the anchor, so identical windows get the same seed at the same offset wherever
    they occur.
    """
    farthest_block = (anchors.position - anchors.context_start) // width
    nearest_block = (anchors.position - anchors.context_end + window_length) // width
    block_counts = np.where(is_hot, farthest_block - nearest_block + 1, 1)
    result = anchors.take(np.repeat(np.arange(len(block_counts)), block_counts))
    is_split = np.repeat(is_hot, block_counts)
    last_window_starts = result.position[is_split] + width * concat_ranges(
        -farthest_block[is_hot], block_counts[is_hot]
    )
    result.seed[is_split] = _hash_at(
        words, last_window_starts, window_length - width + 1
    )
    result.position[is_split] = last_window_starts
    result.context_start[is_split] = np.maximum(
        result.context_start[is_split], last_window_starts - width + 1
    )
    result.context_end[is_split] = np.minimum(
        result.context_end[is_split], last_window_starts + window_length
    )
    return result
