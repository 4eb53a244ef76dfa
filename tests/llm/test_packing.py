"""Test that sequence packing chooses optimal cuts and unpacks to the original documents."""

from __future__ import annotations

import zlib
from itertools import accumulate, combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up import (
    create_documents_df,
    sort_by_id,
    edge_case_rows,
    generate_text,
)
from wardbook.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    explode_pieces,
)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_cut_cost_matches_brute_force_minimum(segments):
    positions = [0, *accumulate(size for size, _ in segments)]
    penalties = [0, *(penalty for _, penalty in segments)]

    def cost(cuts) -> float:
        sizes = np.diff(cuts)
        return (
            sum(10 - sizes) + sum(penalties[positions.index(cut)] for cut in cuts)
            if max(sizes) <= 10
            else np.inf
        )

    candidates = (
        inner
        for count in range(len(segments))
        for inner in combinations(positions[1:-1], count)
    )
    assert cost(find_optimal_cuts(positions, penalties, 10)) == min(
        cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_packing_round_trips_in_order_with_low_padding(spark, word_tokenizer):
    rows = (
        [(n, generate_text(n, 3 * n)) for n in range(60)]
        + [(60, "unbroken " * 700)]
        + edge_case_rows()
    )
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        (doc_id, [*tokenizer.encode(text).ids, 2]) for doc_id, text in sort_by_id(rows)
    ]
    config = PackingConfig(
        capacity=512, sentence_penalty=8, mid_sentence_penalty=24, mid_sentence_step=16
    )
    packed_df = pack_documents(
        create_documents_df(spark, rows), word_tokenizer, config, docs_per_shard=25
    )

    unpacked, seq_lengths = [], {}
    for piece in (
        explode_pieces(packed_df.coalesce(1)).orderBy("sequence_id", "offset").collect()
    ):
        if piece.start == 0:
            unpacked.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][1]))
        assert piece.doc_tokens == len(expected[len(unpacked) - 1][1])
        assert piece.offset == seq_lengths.get(
            piece.sequence_id, 0
        ) and piece.ids_crc32 == zlib.crc32(piece.tokens)
        unpacked[-1][1].extend(np.frombuffer(piece.tokens, "<u4").tolist())
        seq_lengths[piece.sequence_id] = piece.offset + piece.length
    assert unpacked == expected
    assert (
        max(seq_lengths.values()) <= 512
        and np.mean(list(seq_lengths.values())) > 0.96 * 512
    )


def test_prefers_document_then_sentence_boundaries_and_leaves_powers_of_two_unpadded(
    spark, word_tokenizer
):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (2, "a b c d e f g h. i j k l m")]
    )
    config = PackingConfig(capacity=12, pad_id=7)
    sequences = sorted(pack_documents(docs_df, word_tokenizer, config).collect())
    assert [(row.n_tokens, len(row.tokens) // 4) for row in sequences] == [
        (4, 4),
        (9, 12),
        (6, 12),
    ]
    assert np.frombuffer(sequences[2].tokens, "<u4")[5:].tolist() == [2] + [7] * 6
    assert pack_documents(docs_df.limit(0), word_tokenizer).collect() == []
