"""Format conversations for fine-tuning as rendered text, token ids, and a loss mask over the assistant's tokens.

A conversation is rendered in full and encoded once, so its tokens match those the model sees at inference time. The
character spans of assistant turns are then mapped to tokens by binary search over the token offsets. Every template
marker is a special token, so no token crosses a turn boundary.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_to_columns,
    concat_ranges,
    group_sorted_rows,
)
from wardbook.llm.corpus import clean_text
from wardbook.llm.tokenizing import (
    broadcast_tokenizer,
    encode_with_offsets,
    load_tokenizer,
)
from wardbook.operators.joins import lookup_join

ASSISTANT = "assistant"

# Opening and closing turn markers for each role. Any other role is rendered as [ROLE]name[/ROLE]text[/TURN].
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")

TURNS_PER_SECTION = 1_024
CHARS_PER_PART = 1_000_000

_CHARS_PER_BATCH = 2**18
_PARTS_SCHEMA = (
    "conv_id bigint, section bigint, part int, is_whole boolean, n_turns bigint, "
    "formatted string, token_ids array<int>, loss_mask array<boolean>"
)


class Turn(NamedTuple):
    role: str
    text: str


class RenderedConversation(NamedTuple):
    """The rendered text of a conversation and the character spans of its assistant messages, in ascending order."""

    text: str
    spans: list[tuple[int, int]]


class ChatTemplate:
    """Renders, encodes and parses conversations with a byte-level tokenizer, adding the markers as special tokens.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of any marker or
    special token. This prevents message content from ending a turn, and the escaping is reversible.
    """

    def __init__(self, tokenizer_definition: str):
        self._tokenizer = load_tokenizer(tokenizer_definition)
        self._tokenizer.add_special_tokens(
            [
                *(marker for pair in MARKERS.values() for marker in pair),
                *OTHER_ROLE_MARKERS,
            ]
        )
        self._definition = self._tokenizer.to_str()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        special_token_pattern = "|".join(
            re.escape(token.content) for token in added_tokens if token.special
        )
        self._control = re.compile(f"({special_token_pattern})")
        self._needs_escape = re.compile(rf"\\|(?={special_token_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        if "\\" not in text and not self._control.search(text):
            return text
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Iterable[Turn]) -> RenderedConversation:
        rendered_turns, spans, offset = [], [], 0
        for role, text in turns:
            opening, closing = MARKERS.get(role) or (
                OTHER_ROLE_MARKERS[0] + self.escape(role) + OTHER_ROLE_MARKERS[1],
                OTHER_ROLE_MARKERS[2],
            )
            rendered_turns.append(opening + self.escape(text) + closing)
            if role == ASSISTANT:
                spans.append(
                    (
                        offset + len(opening),
                        offset + len(rendered_turns[-1]) - len(closing),
                    )
                )
            offset += len(rendered_turns[-1])
        return RenderedConversation("".join(rendered_turns), spans)

    def encode(
        self, formatted: str, spans: list[tuple[int, int]], with_end_marker: bool
    ) -> tuple[list, np.ndarray]:
        """Return the token ids of a rendered text and a mask that is true for the tokens within ``spans``."""
        ids, mask = self.encode_all(
            [RenderedConversation(formatted, spans)], with_end_marker
        )
        return ids.values.to_pylist(), mask.values.to_numpy(zero_copy_only=False)

    def encode_all(
        self, conversations: Sequence[RenderedConversation], with_end_marker: bool
    ) -> tuple[pa.ListArray, pa.ListArray]:
        """Batch version of :meth:`encode`, returning token ids and a mask for each conversation."""
        texts = [conv.text for conv in conversations]
        tokens = encode_with_offsets(texts, self._definition)
        spans = np.array(
            [span for conv in conversations for span in conv.spans], np.int64
        ).reshape(-1, 2)
        base_offsets = np.repeat(
            lengths_to_offsets(list(map(len, texts)))[:-1],
            [len(conv.spans) for conv in conversations],
        )
        char_starts, char_ends = spans.T + base_offsets

        token_starts = np.searchsorted(tokens.ends, char_starts, "right")
        token_ends = np.searchsorted(tokens.starts, char_ends)
        mask = np.zeros(len(tokens.ids), bool)
        mask[
            concat_ranges(token_starts, token_ends + with_end_marker - token_starts)
        ] = True
        list_offsets = tokens.borders.astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, tokens.ids.view(np.int32)
        ), pa.ListArray.from_arrays(list_offsets, mask)

    def decode(self, token_ids: Iterable[int]) -> str:
        return self._tokenizer.decode(list(token_ids), skip_special_tokens=False)

    def turns_in(self, formatted: str) -> Iterator[Turn]:
        """Parse a rendered conversation back into its turns."""
        role_by_marker = {opening: role for role, (opening, _) in MARKERS.items()}
        _, *segments = self._control.split(formatted)
        prev_text = ""
        for marker, text in zip(segments[::2], segments[1::2]):
            if marker in role_by_marker:
                yield Turn(role_by_marker[marker], self.unescape(text))
            elif marker == OTHER_ROLE_MARKERS[1]:
                yield Turn(self.unescape(prev_text), self.unescape(text))
            prev_text = text


@lru_cache(maxsize=1)
def chat_template(tokenizer_definition: str) -> ChatTemplate:
    """Return the template for a serialized tokenizer, cached per process."""
    return ChatTemplate(tokenizer_definition)


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    loss_on_end_marker: bool = False,
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``formatted``, ``token_ids`` and ``loss_mask``.

    A conversation normally yields one row, with ``is_whole`` set and its turn count in ``n_turns``. To spread very long
    conversations across tasks and bound memory use, a new ``section`` starts every ``turns_per_section`` turn numbers
    and a new ``part`` after ``chars_per_part`` characters. Concatenating the rows by section and part gives the same
    result as formatting the conversation in one pass.

    Every input row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role and
    text. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    ``loss_on_end_marker`` also includes the closing marker of each assistant turn in the loss.
    """
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def format_sections(batches: Batches) -> Iterator[list]:
        template = chat_template(tokenizer.value)
        parts = _render_parts(batches, template, chars_per_part)
        for chunk in _chunk_by_size(
            parts, lambda part: len(part[-1].text), _CHARS_PER_BATCH
        ):
            *metadata_columns, rendered = zip(*chunk)
            yield [
                *metadata_columns,
                [conv.text for conv in rendered],
                *template.encode_all(rendered, loss_on_end_marker),
            ]

    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1))
    keyed_turns = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.call_function("div", turn_number, F.lit(turns_per_section)).alias("section"),
        turn_number.alias("turn"),
        clean_text("role").alias("role"),
        clean_text().alias("text"),
    )
    multi_section_convs = (
        keyed_turns.groupBy("conv_id")
        .agg(F.expr("min(section) < max(section) AS continues"))
        .filter("continues")
    )
    sorted_turns = (
        lookup_join(keyed_turns, multi_section_convs, ["conv_id"], null_matches=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(*keyed_turns.columns)
        .select("conv_id", "section", "continues", "role", "text")
    )
    return map_to_columns(sorted_turns, format_sections, _PARTS_SCHEMA)


def _render_parts(
    batches: Batches, template: ChatTemplate, chars_per_part: int
) -> Iterator[tuple]:
    for section in group_sorted_rows(batches, key_columns=2):
        parts = _chunk_by_size(section, lambda row: len(row[-1]) + 1, chars_per_part)
        for part_index, (rows, next_part) in enumerate(pairwise(chain(parts, [None]))):
            *key, is_multi_section, _, _ = rows[0]
            is_whole = part_index == 0 and not next_part and not is_multi_section
            yield *key, part_index, is_whole, len(rows), template.render(
                Turn(role, text) for *_, role, text in rows
            )


def _chunk_by_size(
    rows: Iterable[tuple], size_of: Callable[[tuple], int], target_size: int
) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks, emitting each one once its total size reaches ``target_size``."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += size_of(row)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
