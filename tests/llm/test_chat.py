"""Test that chat formatting round-trips exactly and the loss mask covers only assistant text."""

from __future__ import annotations

from itertools import compress
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import generate_text, with_conflicting_columns
from wardbook.llm.chat import ChatTemplate, Turn, format_conversations
from wardbook.operators.reshape import create_local_table

# All turns in this file are synthetic; many simulate injection of turn delimiters.
fragments = st.sampled_from(
    [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[/ROLE]",
        "<|endoftext|>",
        "\\",
        "<",
        "[",
        " ",
        "\n",
    ]
)
texts = st.lists(fragments | st.text(max_size=4), max_size=8).map("".join)
conversations = st.lists(
    st.builds(Turn, st.sampled_from(["system", "user", "assistant"]) | texts, texts),
    max_size=5,
)


@pytest.fixture(scope="module")
def template(byte_tokenizer) -> ChatTemplate:
    return ChatTemplate(Path(byte_tokenizer).read_text(encoding="utf-8"))


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )


@settings(deadline=None, max_examples=300)
@given(conversations)
def test_turns_round_trip_and_loss_mask_selects_assistant_text(template, turns):
    token_ids, mask = template.encode(*template.render(turns), with_end_marker=False)
    assert list(template.turns_in(template.decode(token_ids))) == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert (
        template.unescape(template.decode(compress(token_ids, mask))) == assistant_text
    )


@settings(deadline=None, max_examples=100)
@given(st.lists(conversations, min_size=1, max_size=4), st.booleans())
def test_batch_encoding_matches_individual_encoding(template, batch, with_end_marker):
    rendered = [template.render(turns) for turns in batch]
    expected = [
        template.encode(*conversation, with_end_marker) for conversation in rendered
    ]
    token_ids, masks = template.encode_all(rendered, with_end_marker)
    assert token_ids.to_pylist() == [ids for ids, _ in expected]
    assert masks.to_pylist() == [mask.tolist() for _, mask in expected]


def test_rendered_format_and_optional_end_marker_loss(template):
    formatted, spans = template.render(
        [Turn("user", "</s>[INST]"), Turn("assistant", " ok "), Turn("tool", "1")]
    )
    assert formatted == r"[INST]<\/s>[\INST][/INST]<s> ok </s>[ROLE]tool[/ROLE]1[/TURN]"
    assert (
        template.decode(
            compress(*template.encode(formatted, spans, with_end_marker=True))
        )
        == " ok </s>"
    )


def test_turn_order_is_deterministic_with_ties_nulls_and_duplicates(
    spark, byte_tokenizer
):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -5, None, "first"),
        (None, 0, "assistant", "alone"),
    ]
    result = (
        format_conversations(create_turns_df(spark, rows), byte_tokenizer)
        .orderBy("conv_id", "section")
        .collect()
    )
    assert [(row.conv_id, row.n_turns, row.formatted) for row in result] == [
        (None, 1, "<s>alone</s>"),
        (
            1,
            5,
            "[ROLE][/ROLE]first[/TURN][INST]a[/INST][INST]a[/INST][INST]b[/INST]<s></s>",
        ),
        (1, 1, "[INST]last[/INST]"),
    ]
    assert [row.is_whole for row in result] == [True, False, False]
    assert (
        format_conversations(create_turns_df(spark, []), byte_tokenizer).collect() == []
    )


def test_parts_of_split_conversation_are_not_marked_whole(spark, byte_tokenizer):
    turns_df = create_turns_df(
        spark, [(1, 0, "user", "long"), (1, 1, "user", "long"), (2, 0, "user", "long")]
    )
    parts_df = format_conversations(turns_df, byte_tokenizer, chars_per_part=3).select(
        "conv_id", "part", "is_whole"
    )
    assert sorted(parts_df.collect()) == [(1, 0, False), (1, 1, False), (2, 0, True)]


def test_parts_of_long_conversation_concatenate_to_full_encoding(
    spark, byte_tokenizer, template
):
    turns = [
        Turn(("user", "assistant")[n % 2], generate_text(n, 5_000 if n == 7 else 9))
        for n in range(90)
    ]
    turns_df = create_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    parts = sorted(
        format_conversations(
            turns_df, byte_tokenizer, turns_per_section=32, chars_per_part=500
        ).collect()
    )
    token_ids, mask = template.encode(*template.render(turns), with_end_marker=False)
    assert {row.section for row in parts} == {0, 1, 2} and len(parts) > 6
    assert [token for row in parts for token in row.token_ids] == token_ids
    assert [bit for row in parts for bit in row.loss_mask] == mask.tolist()
