"""Exact substring deduplication: find and remove long repeated byte strings with a distributed suffix array.

1. Reduce each text to anchors, about one per 70 bytes (:mod:`wardbook.llm.anchors`).
2. Drop anchors whose seed occurs once, as they cannot be part of a repeat. Only hashes are shuffled to find them.
3. Build the suffix array by bucketing the suffixes at the remaining anchors by seed and sorting them.
4. Find each bucket's maximal repeats with a stack-based scan (:mod:`wardbook.llm.suffix_array`).
5. Join on context to map each repeat to all its occurrences.

Bucket size does not grow with the number of duplicates: a task emits each distinct context at most twice, and a hot
seed (one with too many distinct contexts) is replaced by progressively longer seeds, up to a full window.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardbook.llm import suffix_array
from wardbook.llm.anchors import MIN_WINDOW_LENGTH, block_widths, find_anchors
from wardbook.llm.batches import (
    Batches,
    to_bytes_and_offsets,
    map_to_columns,
    map_to_rows,
    iter_rows,
    group_sorted_rows,
    slice_batches,
    use_small_batches,
)
from wardbook.llm.corpus import one_in
from wardbook.operators.joins import lookup_join
from wardbook.operators.skew import get_shuffle_partitions
from wardbook.storage.scratch import stash, materialize_with_cleanup

MIN_LENGTH = 200
HOT_SEED_THRESHOLD = 2_000

# Key texts by both id and hash to distinguish rows with duplicate or null ids.
_TEXT_KEYS = ["doc_id", "text_hash"]
_CONTEXT_KEYS = ["seed", "context_hash"]

_SLICE_BYTES = 2**17
_SAMPLED_CONTEXTS = 20
_MAX_HOT_SEEDS = 1_000_000
_MAX_CACHED_CONTEXTS = 500_000
_RANKS_PER_LOT = 10_000


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, crowded: int = HOT_SEED_THRESHOLD
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never span documents.
    Return one row per input row: ``doc_id``, ``n_bytes``, the ``removed`` spans as ``(start, end)`` and the ``kept``
    bytes. Nothing is removed from null or short texts, duplicate rows count as repeats of each other, and null or
    duplicate ids are supported. ``crowded`` is the hot seed threshold: the number of distinct contexts at which a
    bucket is split. It does not affect the result.
    """
    with_removals = _with_repeat_removals(
        docs.select("doc_id", "text"), min_length, crowded
    )
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return with_removals.select(
        "row.doc_id", n_bytes.alias("n_bytes"), "cut.removed", "cut.kept"
    )


def strip_repeats_from_text(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeats from ``text`` without splitting UTF-8 characters, preserving all other columns."""
    with_removals = _with_repeat_removals(
        docs, min_length, HOT_SEED_THRESHOLD, whole_characters=True
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("cut.kept").cast("string"))
    return with_removals.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, crowded: int = HOT_SEED_THRESHOLD
) -> DataFrame:
    """List all occurrences of each maximal repeat: ``repeat_id``, ``length``, ``n_places``, ``doc_id``, ``start``.

    A repeat is maximal when its occurrences are not all preceded, nor all followed, by the same byte. It may be longer
    than any context, so the suffixes at candidate start offsets are sorted and scanned again at full length. That scan
    streams each window's distinct suffixes and identifies each repeat by a rank interval, which is then expanded into
    occurrences in parallel. The output can be far larger than the corpus, so repeat removal does not use it.
    Lengths and offsets are in bytes; nulls and duplicates are handled as in :func:`remove_repeats`.
    """

    def compute_groups() -> DataFrame:
        with_spans = _join_on_text_keys(
            _prepare_texts(docs),
            _find_spans(docs, min_length, crowded, _scan_repeat_spans, cell=1),
        )
        with_spans = stash(with_spans.filter("spans IS NOT NULL"))
        with_starts = _join_on_text_keys(
            with_spans, _find_left_diverse_starts(with_spans, min_length)
        ).filter("starts IS NOT NULL")
        schema = "doc_id bigint, start bigint, before int, window binary, suffix_hash binary, suffix binary"
        suffixes = stash(
            map_to_rows(
                with_starts, partial(_scan_full_suffixes, min_length=min_length), schema
            )
        )
        sorted_suffixes = (
            suffixes.groupBy("window", "suffix_hash", "suffix")
            .agg(F.count("*"), F.min("before"), F.max("before"))
            .repartition("window")
            .sortWithinPartitions("window", "suffix")
        )
        closed_field = (
            "closed array<struct<length: bigint, first: bigint, n_places: bigint>>"
        )
        ranked_suffixes = map_to_rows(
            sorted_suffixes,
            _scan_lcp_intervals,
            f"window binary, suffix_hash binary, rank bigint, {closed_field}",
        )
        groups = _explode_repeat_intervals(stash(ranked_suffixes))
        occurrences = lookup_join(
            suffixes.select("suffix_hash", "doc_id", "start"),
            groups,
            ["suffix_hash"],
            "inner",
        )
        return occurrences.select("repeat_id", "length", "n_places", "doc_id", "start")

    with use_small_batches(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, compute_groups)


def _with_repeat_removals(
    docs: DataFrame, min_length: int, crowded: int, whole_characters: bool = False
) -> DataFrame:
    """Return each input row as a ``row`` struct, with a ``cut`` struct of its removed spans and remaining bytes."""

    @F.arrow_udf("removed array<struct<start: bigint, end: bigint>>, kept binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        results = (
            _remove_spans(text.as_py() or b"", text_spans.values, whole_characters)
            for text, text_spans in zip(texts, spans)
        )
        return pa.array(
            results,
            pa.struct([("removed", pa.list_(span_type)), ("kept", pa.binary())]),
        )

    rows = docs.select(
        "doc_id", F.hash("text").alias("text_hash"), F.struct("*").alias("row")
    )
    with use_small_batches(docs.sparkSession):
        spans = materialize_with_cleanup(
            docs.sparkSession,
            partial(
                _find_spans, docs, min_length, crowded, _scan_covered_spans, min_length
            ),
        )
    return _join_on_text_keys(rows, spans).select(
        "row", remove_spans_udf(F.col("row.text").cast("binary"), "spans").alias("cut")
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "hash(text) AS text_hash",
        "CAST(coalesce(text, '') AS BINARY) AS text",
    )


def _find_spans(
    docs: DataFrame, min_length: int, crowded: int, scan: Callable, cell: int
) -> DataFrame:
    """Return the ``spans`` that ``scan`` finds in each text's contexts, packed as ``(start << 32) + end``.

    Spans that start in the same bin of ``cell`` bytes are merged, which keeps the list short even for periodic text.
    """
    occurrences = _find_candidate_occurrences(docs, min_length, crowded)
    schema = "seed bigint, context_hash bigint, low int, high int"
    context_spans = map_to_rows(
        _build_suffix_array(occurrences),
        partial(scan, min_length=min_length),
        schema,
        10_000,
    )
    return (
        lookup_join(
            occurrences.drop("context", "anchor"), context_spans, _CONTEXT_KEYS, "inner"
        )
        .groupBy(*_TEXT_KEYS, F.expr(f"(start + low) DIV {cell}"))
        .agg(
            F.expr(
                "shiftleft(CAST(min(start + low) AS BIGINT), 32) + max(start + high) AS span"
            )
        )
        .groupBy(*_TEXT_KEYS)
        .agg(F.collect_list("span").alias("spans"))
    )


def _join_on_text_keys(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    renamed_lookup = lookup.withColumnsRenamed(
        {key: f"their_{key}" for key in _TEXT_KEYS}
    )
    join_conditions = [
        F.col(key).eqNullSafe(F.col(f"their_{key}")) for key in _TEXT_KEYS
    ]
    return rows.join(renamed_lookup, join_conditions, "left").drop(
        *(f"their_{key}" for key in _TEXT_KEYS)
    )


def _find_candidate_occurrences(
    docs: DataFrame, min_length: int, crowded: int
) -> DataFrame:
    """Locate each context with a repeated seed. Only its first two occurrences per task include the context bytes."""
    if min_length < MIN_WINDOW_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_WINDOW_LENGTH}")
    texts = _prepare_texts(docs)
    hot_seeds = docs.sparkSession.sparkContext.broadcast(
        _find_hot_seeds(texts, min_length, crowded)
    )
    scan_kwargs = {"min_length": min_length, "crowded_seeds": hot_seeds}

    schema = "seed bigint, places bigint, doc_id bigint, text_hash int, number int"
    singleton_anchors = (
        map_to_columns(texts, partial(_count_seeds, **scan_kwargs), schema)
        .groupBy("seed")
        .agg(
            F.sum("places").alias("places"),
            *(F.min(name).alias(name) for name in [*_TEXT_KEYS, "number"]),
        )
        .filter("places = 1")
        .groupBy(*_TEXT_KEYS)
        .agg(F.collect_list("number").alias("lone"))
    )
    schema = "doc_id bigint, text_hash int, start int, seed bigint, context_hash bigint, context binary, anchor int"
    return stash(
        map_to_columns(
            _join_on_text_keys(texts, stash(singleton_anchors)),
            partial(_scan_occurrences, **scan_kwargs),
            schema,
        )
    )


def _find_hot_seeds(texts: DataFrame, min_length: int, crowded: int) -> np.ndarray:
    """Return the seeds with the most distinct contexts, estimated from a sample, in ascending seed order.

    The longer seeds that replace a hot seed may also be hot, so the sample is rescanned after each split.
    """

    def scan_contexts(batches: Batches, known_hot_seeds: np.ndarray) -> Iterator[list]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            data, offsets = to_bytes_and_offsets(batch["text"])
            anchors = find_anchors(data, offsets, min_length, known_hot_seeds)
            yield from (
                [chunk.seed, _hash_contexts(contexts)]
                for chunk, contexts in anchors.with_contexts(data)
            )

    step = max(1, crowded // _SAMPLED_CONTEXTS)
    sample = one_in(texts, step)
    hot_seeds = np.empty(0, np.int64)
    for _ in block_widths(min_length):
        sampled_contexts = map_to_columns(
            sample,
            partial(scan_contexts, known_hot_seeds=hot_seeds),
            "seed bigint, context_hash bigint",
        ).distinct()
        hot_seed_counts = (
            sampled_contexts.groupBy("seed")
            .count()
            .filter(F.col("count") * step >= crowded)
        )
        new_seeds = (
            hot_seed_counts.orderBy(F.desc("count"), "seed")
            .limit(_MAX_HOT_SEEDS)
            .toArrow()["seed"]
            .to_numpy()
        )
        if not len(new_seeds):
            break
        hot_seeds = np.union1d(hot_seeds, new_seeds)
    return hot_seeds


def _build_suffix_array(occurrences: DataFrame) -> DataFrame:
    """Partition suffixes by seed and sort them. Each is represented by a ``context`` and its ``anchor`` offset."""
    contexts = occurrences.filter("context IS NOT NULL").select(
        *_CONTEXT_KEYS, "context", "anchor"
    )
    return contexts.repartition("seed").sortWithinPartitions(
        "seed", F.expr("substring(context, anchor + 1)")
    )


def _find_left_diverse_starts(with_spans: DataFrame, min_length: int) -> DataFrame:
    """Return, per text, the ``starts`` of spans whose first window is not always preceded by the same byte."""
    start_expr = "explode(array_distinct(transform(spans, span -> CAST(shiftright(span, 32) AS INT)))) AS start"
    starts = with_spans.selectExpr(*_TEXT_KEYS, "text", start_expr).selectExpr(
        *_TEXT_KEYS,
        "start",
        f"xxhash64(substring(text, start + 1, {min_length})) AS window",
        f"IF(start > 0, crc32(substring(text, start, 1)), {suffix_array.TEXT_START}) AS before",
    )
    is_diverse = F.expr(
        f"min(before) < max(before) OR min(before) = {suffix_array.TEXT_START} AS is_diverse"
    )
    diverse_windows = starts.groupBy("window").agg(is_diverse).filter("is_diverse")
    return (
        lookup_join(starts, diverse_windows, ["window"], "left_semi")
        .groupBy(*_TEXT_KEYS)
        .agg(F.collect_set("start").alias("starts"))
    )


def _explode_repeat_intervals(ranked_suffixes: DataFrame) -> DataFrame:
    """Explode each repeat into one ``suffix_hash`` per rank in its interval. Wide intervals are chunked across tasks."""
    chunks = (
        ranked_suffixes.selectExpr("window", "rank AS last", "inline(closed)")
        .withColumn("lot", F.expr(f"explode(sequence(first, last, {_RANKS_PER_LOT}))"))
        .repartition(
            get_shuffle_partitions(ranked_suffixes.sparkSession),
            "window",
            "length",
            "lot",
        )
    )
    return (
        chunks.withColumn(
            "rank",
            F.expr(f"explode(sequence(lot, least(lot + {_RANKS_PER_LOT - 1}, last)))"),
        )
        .join(ranked_suffixes.drop("closed"), ["window", "rank"])
        .selectExpr(
            "suffix_hash",
            "concat_ws('-', hex(window), first, length) AS repeat_id",
            "length",
            "n_places",
        )
    )


def _hash_contexts(contexts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, contexts), np.uint64, len(contexts)).view(
        np.int64
    )


def _count_seeds(
    batches: Batches, min_length: int, crowded_seeds: Broadcast
) -> Iterator[list]:
    """Yield each seed's count per batch slice, with the text keys and anchor index of its first occurrence."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        anchors = find_anchors(
            *to_bytes_and_offsets(batch["text"]), min_length, crowded_seeds.value
        )
        seeds, first_indices, counts = np.unique(
            anchors.seed, return_index=True, return_counts=True
        )
        text_indices = anchors.text[first_indices]
        yield [
            seeds,
            counts,
            *(batch[key].take(text_indices) for key in _TEXT_KEYS),
            first_indices - np.searchsorted(anchors.text, text_indices),
        ]


def _scan_occurrences(
    batches: Batches, min_length: int, crowded_seeds: Broadcast
) -> Iterator[list]:
    context_counts: Counter[int] = Counter()
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = to_bytes_and_offsets(batch["text"])
        anchors = find_anchors(data, offsets, min_length, crowded_seeds.value)
        first_anchor_indices = np.searchsorted(
            anchors.text, pc.list_parent_indices(batch["lone"]).to_numpy()
        )
        singleton_indices = first_anchor_indices + batch["lone"].flatten().to_numpy()
        repeated_anchors = anchors.take(
            np.delete(np.arange(len(anchors.text)), singleton_indices)
        )

        for chunk, contexts in repeated_anchors.with_contexts(data):
            hashes = _hash_contexts(contexts)
            if len(context_counts) > _MAX_CACHED_CONTEXTS:
                context_counts.clear()
            for i, context_hash in enumerate(hashes.tolist()):
                context_counts[context_hash] += 1
                if context_counts[context_hash] > 2:
                    contexts[i] = None
            keys = [batch[key].take(chunk.text) for key in _TEXT_KEYS]
            start = chunk.context_start
            yield [
                *keys,
                start - offsets[chunk.text],
                chunk.seed,
                hashes,
                contexts,
                chunk.position - start,
            ]


def _scan(
    batches: Batches, min_length: int
) -> Iterator[tuple[list[tuple], Iterator[suffix_array.Repeat]]]:
    """Yield the rows and maximal repeats of each suffix array bucket. At most two copies of a row are needed."""
    for group in group_sorted_rows(batches, key_columns=1):
        row_counts: dict[tuple, int] = {}
        for row in group:
            row_counts[row] = 2 if row in row_counts else 1
        bucket = [row for row, count in row_counts.items() for _ in range(count)]
        suffixes = [context[anchor:] for _, _, context, anchor in bucket]
        reversed_prefixes = [context[:anchor][::-1] for _, _, context, anchor in bucket]
        yield bucket, suffix_array.iter_maximal_repeats(
            suffixes, reversed_prefixes, min_length
        )


def _scan_repeat_spans(batches: Batches, min_length: int) -> Iterator[tuple]:
    """Yield the span of the longest repeat at each repeat start offset in a context."""
    for bucket, repeats in _scan(batches, min_length):
        ends: dict[tuple, int] = {}
        for left, right, ranks in repeats:
            for seed, context_hash, _, anchor in map(bucket.__getitem__, ranks):
                ends.setdefault((seed, context_hash, anchor - left), anchor + right)
        yield from ((*start, end) for start, end in ends.items())


def _scan_covered_spans(batches: Batches, min_length: int) -> Iterator[tuple]:
    """Yield the span covered by each context's repeats. It is contiguous because they all contain the anchor."""
    for bucket, repeats in _scan(batches, min_length):
        extents: dict[tuple, tuple[int, int]] = {}
        for left, right, ranks in repeats:
            for rank in ranks:
                max_left, max_right = extents.get(bucket[rank], (0, 0))
                extents[bucket[rank]] = max(left, max_left), max(right, max_right)
        for (seed, context_hash, _, anchor), (left, right) in extents.items():
            yield seed, context_hash, anchor - left, anchor + right


def _scan_full_suffixes(batches: Batches, min_length: int) -> Iterator[tuple]:
    """Yield the suffix at each start offset, truncated at the end of the merged repeat span that contains it."""
    for doc_id, _, text, spans, starts in iter_rows(batches):
        _, span_ends = _merged(*np.divmod(np.sort(spans), 2**32))
        for start in starts:
            suffix = text[start : span_ends[bisect(span_ends, start)]]
            preceding_byte = text[start - 1] if start else suffix_array.TEXT_START
            yield doc_id, start, preceding_byte, xxh3_128_digest(
                suffix[:min_length]
            ), xxh3_128_digest(suffix), suffix


def _scan_lcp_intervals(batches: Batches) -> Iterator[tuple]:
    """Yield each suffix's rank within its window bucket, with the maximal repeats whose LCP intervals end there."""
    for bucket in group_sorted_rows(batches, key_columns=1):
        rows, lookahead = tee(bucket)
        intervals_by_rank = suffix_array.iter_left_diverse_intervals(
            row[2:] for row in lookahead
        )
        for rank, (row, intervals) in enumerate(zip(rows, intervals_by_rank)):
            yield *row[:2], rank, [
                (interval.length, interval.first, interval.n_places)
                for interval in intervals
            ]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans and return their starts and ends. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    is_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, is_gap)].tolist(),
        ends[np.append(is_gap, True)].tolist(),
    )


def _remove_spans(
    text: bytes, spans: pa.Array | None, whole_characters: bool
) -> tuple[list[tuple[int, int]], bytes]:
    if spans is None:
        return [], text
    starts, ends = np.divmod(np.sort(spans.to_numpy()), 2**32)
    if whole_characters:
        is_char_boundary = np.append(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, True)
        is_char_boundary[0] = True
        boundaries = np.flatnonzero(is_char_boundary)
        starts, ends = (
            boundaries[np.searchsorted(boundaries, starts, "right") - 1],
            boundaries[np.searchsorted(boundaries, ends)],
        )
    starts, ends = _merged(starts, ends)
    return list(zip(starts, ends)), b"".join(
        text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
    )
