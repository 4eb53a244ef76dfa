"""Pack documents, in id order, into training sequences of a fixed capacity.

Consecutive documents are concatenated into streams of a few million tokens. Dynamic programming splits each stream to
minimize total padding plus a penalty for every cut inside a document. Streams are packed independently, at the cost of
about half a sequence of padding per stream.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import Batches, lengths_to_offsets, map_to_rows, concat_ranges
from wardbook.llm.shards import DOCS_PER_SHARD, group_by_shard, shard_and_sort
from wardbook.llm.tokenizing import (
    TOKEN_ID,
    EncodedDocuments,
    broadcast_tokenizer,
    encode_documents,
)
from wardbook.llm.words import sorted_unique

# Approximate token limit per packing plan, which bounds task memory regardless of shard size.
_TOKENS_PER_PLAN = 2_000_000
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, tokens binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Each penalty is the cost of that type of cut, measured in padding tokens.

    Cuts between documents have no penalty. Long sentences can be cut every ``mid_sentence_step`` tokens.
    """

    capacity: int = 4_096
    end_id: int = 2
    pad_id: int = 0
    sentence_penalty: int = 64
    mid_sentence_penalty: int = 192
    mid_sentence_step: int = 64

    def padded_length(self, n_tokens: int) -> int:
        """Return ``capacity``, or ``n_tokens`` if it is a power of two and can be batched without padding."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` before padding, padded ``tokens`` and ``pieces``.

    ``tokens`` holds little-endian uint32 ids. Each piece records a ``doc_id``, the ``start`` and ``length`` of its span
    within that document's ``doc_tokens``, and its ``offset`` in the sequence. Sequence ids follow corpus order, with
    gaps between shards. Every row of ``docs`` is packed, including duplicates; null ids sort first and ties are broken
    by text. A null or empty text is encoded as just the end-of-document token.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        for shard, texts in group_by_shard(batches):
            streams = _buffer_token_streams(
                encode_documents(texts, tokenizer.value, config.end_id)
            )
            sequences = (
                sequence
                for stream in streams
                for sequence in _pack_sequences(stream, config)
            )
            yield from (
                (sequence_id, *sequence)
                for sequence_id, sequence in enumerate(sequences, shard << 32)
            )

    return map_to_rows(
        shard_and_sort(docs, docs_per_shard), pack_partition, _SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode :func:`pack_documents` output to one row per piece, with its ``tokens`` and ``ids_crc32`` checksum."""
    token_bytes = TOKEN_ID.itemsize
    tokens = F.expr(
        f"substring(tokens, CAST(offset * {token_bytes} + 1 AS INT), CAST(length * {token_bytes} AS INT))"
    )
    return sequences.select("sequence_id", "tokens", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(tokens).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        tokens.alias("tokens"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Select the cuts from ascending ``positions``, including both endpoints, that minimize padding plus penalties.

    A window from ``p`` to ``q`` costs ``capacity - (q - p)``, so the best ``p`` within ``capacity`` of ``q`` minimizes
    ``cost(p) + p``. A monotonic queue provides this sliding-window minimum in amortized constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for cut in range(1, len(positions)):
        while positions[queue[0][1]] < positions[cut] - capacity:
            queue.popleft()
        min_cost, predecessors[cut] = queue[0]
        cost = min_cost + capacity + penalties[cut]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, cut))

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _buffer_token_streams(
    chunks: Iterable[EncodedDocuments],
) -> Iterator[EncodedDocuments]:
    buffer: list[EncodedDocuments] = []
    for encoded in chunks:
        buffer.append(encoded)
        if sum(len(chunk.ids) for chunk in buffer) >= _TOKENS_PER_PLAN:
            yield _concat_encoded(buffer)
            buffer = []
    if buffer:
        yield _concat_encoded(buffer)


def _concat_encoded(chunks: list[EncodedDocuments]) -> EncodedDocuments:
    offsets = lengths_to_offsets([len(chunk.ids) for chunk in chunks])
    return EncodedDocuments(
        [doc_id for chunk in chunks for doc_id in chunk.doc_ids],
        np.concatenate([chunk.ids for chunk in chunks]),
        lengths_to_offsets(
            np.concatenate([np.diff(chunk.borders) for chunk in chunks])
        ),
        np.concatenate(
            [chunk.sentence_ends + offset for chunk, offset in zip(chunks, offsets)]
        ),
    )


def _pack_sequences(stream: EncodedDocuments, config: PackingConfig) -> Iterator[tuple]:
    cuts = find_optimal_cuts(*_find_candidate_cuts(stream, config), config.capacity)
    for start, end in zip(cuts, cuts[1:]):
        tokens = np.full(config.padded_length(end - start), config.pad_id, TOKEN_ID)
        tokens[: end - start] = stream.ids[start:end]
        yield end - start, tokens.tobytes(), _extract_pieces(stream, start, end)


def _find_candidate_cuts(
    stream: EncodedDocuments, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return candidate cut positions, at most ``capacity`` tokens apart, and the penalty for each."""
    boundaries = sorted_unique(np.concatenate([stream.borders, stream.sentence_ends]))
    step = min(config.mid_sentence_step, config.capacity)
    counts = np.append(-(-np.diff(boundaries) // step), 1)
    step_indices = concat_ranges(np.zeros_like(counts), counts)
    positions = np.repeat(boundaries, counts) + step * step_indices
    penalties = np.where(
        step_indices > 0, config.mid_sentence_penalty, config.sentence_penalty
    )
    penalties[np.searchsorted(positions, stream.borders)] = 0
    return positions.tolist(), penalties.tolist()


def _extract_pieces(stream: EncodedDocuments, start: int, end: int) -> list[tuple]:
    first_doc = int(np.searchsorted(stream.borders, start, "right")) - 1
    boundaries = stream.borders[
        first_doc : np.searchsorted(stream.borders, end) + 1
    ].tolist()
    pieces = []
    for doc_index, (doc_start, doc_end) in enumerate(
        zip(boundaries, boundaries[1:]), first_doc
    ):
        low = max(start, doc_start)
        high = min(end, doc_end)
        pieces.append(
            (
                stream.doc_ids[doc_index],
                low - doc_start,
                high - low,
                doc_end - doc_start,
                low - start,
            )
        )
    return pieces
