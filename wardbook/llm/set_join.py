"""Exact set similarity join: group documents whose Jaccard similarity meets a threshold, given a signature scheme.

1. Deduplicate identical texts by digest, linking each duplicate to one representative.
2. Generate signatures such that similar sets share at least one. Drop signatures that occur in only one document.
3. Compare the members of each signature's bucket with its first member, and build provisional connected components
   from the matches. This connects a large cluster of near duplicates in a linear number of comparisons.
4. Compare members outside a bucket's largest component with all other members, in tiles of bounded size. Pairs within
   a component cannot change the result, so they are never generated.

Each comparison first filters on a distance lower bound from small parity bitmaps, then verifies on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.batches import (
    Batches,
    group_sorted_batches,
    map_to_columns,
    map_to_rows,
    concat_ranges,
    iter_rows,
    group_sorted_rows,
    slice_batches,
    use_small_batches,
)
from wardbook.llm.corpus import one_in, select_clean_text
from wardbook.operators.components import connected_components
from wardbook.operators.joins import lookup_join
from wardbook.storage.scratch import (
    SizedDataFrame,
    stash,
    materialize_with_size,
    materialize_with_cleanup,
)

_SAMPLE_STEP = 50
_MAX_FREQUENT_ELEMENTS = 1_000_000
_FREQUENCY_TABLE_SIZE = 2**23

_TEXT_BYTES_PER_BLOCK = 8 * 2**20
_MOST_TASKS = 100_000
_TILE_SIDE = 1_024
_COMPARED_BYTES = 2**20
_BITMAP_BITS_PER_ELEMENT = 4


class SignatureScheme(Protocol):
    """Interface for converting texts to sets and sets to signatures."""

    threshold: Fraction

    def sets(self, texts: pa.Array) -> Iterable[np.ndarray]:
        """Return each text's 64-bit elements in ascending order. Only a text without words has an empty set."""

    def signatures(
        self, elements: np.ndarray, log_frequencies: np.ndarray
    ) -> np.ndarray:
        """Return 64-bit signatures such that any two sets whose similarity meets ``threshold`` share at least one.

        ``log_frequencies`` is 0 for rare elements and always below 64. Use it to avoid high-frequency signatures.
        """


def find_similar_groups(docs: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return each matched ``doc_id`` with its ``component_id``, the minimum id in its connected component.

    Texts without words and rows with a null id never match. Rows that share an id are treated as one document, with
    the matches of all its texts.
    """

    def compute() -> DataFrame:
        index = _SimilarityIndex.of(docs, scheme)
        groups = stash(
            connected_components(
                index.links(_probe_with_first_member(index.members)), "low", "high"
            )
        )
        extra_edges = index.links(
            _probe_with_remaining_members(
                index.members, groups.toDF("doc_id", "component"), already_first=True
            )
        )
        return connected_components(
            extra_edges.union(index.copy_links).drop("jaccard").union(groups),
            "low",
            "high",
        )

    with use_small_batches(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, compute).toDF(
            "doc_id", "component_id"
        )


def find_similar_pairs(docs: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return all similar pairs of distinct texts as ids ``low`` and ``high`` with their ``jaccard`` similarity.

    Identical texts are represented by their minimum id, which is paired once with each duplicate. The pair count is
    quadratic in cluster size, so prefer :func:`find_similar_groups`, which also documents the edge cases.
    """

    def compute() -> DataFrame:
        index = _SimilarityIndex.of(docs, scheme)
        empty_groups = index.members.selectExpr("doc_id", "doc_id AS component").limit(
            0
        )
        pairs = index.links(
            _probe_with_remaining_members(
                index.members, empty_groups, already_first=False
            )
        )
        return (
            pairs.union(index.copy_links)
            .groupBy("low", "high")
            .agg(F.max("jaccard").alias("jaccard"))
        )

    with use_small_batches(docs.sparkSession):
        return materialize_with_cleanup(docs.sparkSession, compute)


class _SimilarityIndex(NamedTuple):
    """Signature bucket ``members``, their sets and bitmaps, and the exact-duplicate pairs found by digest."""

    members: DataFrame
    sets: DataFrame
    bitmaps: SizedDataFrame
    copy_links: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, scheme: SignatureScheme) -> _SimilarityIndex:
        texts = select_clean_text(docs).filter(
            F.col("doc_id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
        )
        unique_texts, duplicate_pairs, text_bytes = _deduplicate_texts(texts)
        members = stash(
            _deduplicate_buckets(
                stash(_find_shared_signatures(unique_texts, scheme, text_bytes))
            )
        )
        candidates = lookup_join(
            unique_texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        schema = "doc_id bigint, size int, bitmap binary, elements binary"
        sets = stash(
            map_to_rows(
                candidates, partial(_build_sets_and_bitmaps, scheme=scheme), schema
            )
        )
        return cls(
            members,
            sets,
            materialize_with_size(sets.drop("elements").distinct()),
            duplicate_pairs,
            scheme.threshold,
        )

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return the similar pairs between probes and members of other components within each tile."""
        return _verify_pairs(
            _find_candidate_pairs(tiles, self.bitmaps, self.threshold),
            self.sets,
            self.threshold,
        )


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the deduplicated texts (keeping the minimum id), the original-duplicate pairs and the total text bytes."""
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = stash(
        hashed_texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter("original < last")
    )
    duplicates = materialize_with_size(
        lookup_join(digests, duplicate_digests, ["digest"], "inner")
        .filter("doc_id > original")
        .select("doc_id", "digest", "original")
    )
    unique_texts = lookup_join(
        hashed_texts, duplicates, ["doc_id", "digest"], "left_anti"
    ).drop("digest")
    duplicate_pairs = duplicates.rows.selectExpr(
        "original AS low", "doc_id AS high", "1D AS jaccard"
    )
    return unique_texts, duplicate_pairs, digests.agg(F.sum("n_bytes")).first()[0] or 0


def _estimate_log_frequencies(texts: DataFrame, scheme: SignatureScheme) -> np.ndarray:
    """Build a fixed-size table of log2 element counts from a sample, indexed by each element's low bits."""

    def extract_elements(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield [np.concatenate(list(scheme.sets(batch["text"]))).view(np.int64)]

    counts = (
        map_to_columns(one_in(texts, _SAMPLE_STEP), extract_elements, "element bigint")
        .groupBy("element")
        .count()
    )
    frequent = (
        counts.filter("count > 1")
        .orderBy(F.desc("count"), "element")
        .limit(_MAX_FREQUENT_ELEMENTS)
        .toArrow()
    )
    table = np.zeros(_FREQUENCY_TABLE_SIZE, np.uint8)
    log_counts = np.log2(frequent["count"].to_numpy()).astype(np.uint8)
    np.maximum.at(
        table, frequent["element"].to_numpy() % _FREQUENCY_TABLE_SIZE, log_counts
    )
    return table


def _find_shared_signatures(
    texts: DataFrame, scheme: SignatureScheme, text_bytes: int
) -> DataFrame:
    """Return ``signature`` and ``doc_id`` for signatures that occur more than once.

    Nearly all signatures are unique, so they are shuffled as arrays, in blocks by value, and only shared ones become
    rows. Block size stays constant as the corpus grows. Above the task limit, each task processes several blocks.
    """
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, scheme)
    )
    n_blocks = text_bytes // _TEXT_BYTES_PER_BLOCK + 1

    def generate_signatures(batches: Batches) -> Iterator[list]:
        for batch in batches:
            signatures = [
                scheme.signatures(
                    elements,
                    log_frequencies.value[
                        elements.view(np.int64) & (_FREQUENCY_TABLE_SIZE - 1)
                    ],
                )
                for chunk in slice_batches([batch])
                for elements in scheme.sets(chunk["text"])
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(),
                [len(doc_signatures) for doc_signatures in signatures],
            )
            yield _partition_signatures(
                np.concatenate(signatures).view(np.int64), doc_ids, n_blocks
            )

    def filter_shared(batches: Batches) -> Iterator[list]:
        for _, block in group_sorted_batches(batches, "block"):
            chunks = [
                [batch[name].flatten().to_numpy() for name in ("signatures", "doc_ids")]
                for batch in block
            ]
            signatures, doc_ids = map(np.concatenate, zip(*chunks))
            _, inverse, counts = np.unique(
                signatures, return_inverse=True, return_counts=True
            )
            is_shared = counts[inverse] > 1
            yield [signatures[is_shared], doc_ids[is_shared]]

    blocks = map_to_columns(
        texts,
        generate_signatures,
        "block int, signatures array<bigint>, doc_ids array<bigint>",
    )
    blocks = blocks.repartitionById(min(n_blocks, _MOST_TASKS), "block")
    if n_blocks > _MOST_TASKS:
        blocks = blocks.sortWithinPartitions("block")
    return map_to_columns(blocks, filter_shared, "signature bigint, doc_id bigint")


def _partition_signatures(
    signatures: np.ndarray, doc_ids: np.ndarray, n_blocks: int
) -> list:
    """Partition signatures into blocks by value, salting frequent ones in groups of two or three to avoid skew.

    The first group is unsalted. Each group alone shows that its signature is shared, so no block needs all occurrences.
    """
    order = np.argsort(signatures)
    signatures, doc_ids = signatures[order], doc_ids[order]
    _, counts = np.unique(signatures, return_counts=True)
    salts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) // 2,
        np.repeat(np.maximum(counts // 2 - 1, 0), counts),
    )
    blocks = (
        signatures % n_blocks + np.where(salts > 0, salts + signatures[0] % n_blocks, 0)
    ) % n_blocks

    order = np.argsort(blocks, kind="stable")
    block_ids, starts = np.unique(blocks[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    return [
        block_ids,
        *(
            pa.ListArray.from_arrays(offsets, values[order])
            for values in (signatures, doc_ids)
        ),
    ]


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Keep one bucket per distinct set of members, since near duplicates share many signatures."""
    hash_sum = F.sum(F.xxhash64("doc_id", F.lit(1)).cast("decimal(20, 0)"))
    buckets = members.groupBy("signature").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("parity"), hash_sum.alias("total")
    )
    unique_buckets = (
        buckets.groupBy("parity", "total")
        .agg(F.min("signature").alias("signature"))
        .select("signature")
    )
    return lookup_join(members, unique_buckets, ["signature"], "left_semi").distinct()


def _probe_with_first_member(members: DataFrame) -> DataFrame:
    """Build tiles with each bucket's minimum id as the probe, merging buckets that share it to avoid repeated pairs."""
    first_members = members.groupBy("signature").agg(F.min("doc_id").alias("first"))
    merged = stash(
        lookup_join(members, first_members, ["signature"])
        .selectExpr("first AS signature", "doc_id")
        .distinct()
    )
    sizes = merged.groupBy("signature").agg(F.count("*").alias("n_members"))
    probe_columns = {
        "component": F.col("doc_id"),
        "is_probe": F.expr("doc_id = signature"),
        "n_probes": F.lit(1),
    }
    return _assign_tiles(
        lookup_join(merged, sizes, ["signature"]).withColumns(probe_columns)
    )


def _probe_with_remaining_members(
    members: DataFrame, groups: DataFrame, already_first: bool
) -> DataFrame:
    """Build tiles with all members outside each bucket's largest component as probes.

    If ``already_first`` is set, skip two-member buckets, which the first-member pass has fully compared.
    """
    members = lookup_join(members, groups, ["doc_id"]).withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    unresolved_buckets = (
        members.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.sum("count").alias("n_members"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .selectExpr(
            "signature",
            "n_members",
            "n_members - largest.count AS n_probes",
            "largest.component AS largest",
        )
        .filter(f"n_probes > 0 AND n_members > {2 if already_first else 1}")
    )
    unresolved_members = lookup_join(
        members, unresolved_buckets, ["signature"], "inner"
    )
    return _assign_tiles(
        unresolved_members.withColumn("is_probe", F.expr("component <> largest"))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into a grid of tiles so that every probe shares a tile with every member.

    Each member is replicated to one column of the grid, and each probe to one row as well.
    """
    height = f"ceil(n_probes / {_TILE_SIDE})"
    width = f"ceil(n_members / {_TILE_SIDE})"
    row_index = f"pmod(hash(doc_id), {height})"
    column_index = f"pmod(xxhash64(doc_id), {width})"
    column_tiles = (
        f"transform(sequence(0, {height} - 1), y -> y * {width} + {column_index})"
    )
    row_tiles = f"transform(sequence(0, {width} - 1), x -> {row_index} * {width} + x)"
    tile_expr = f"explode(IF(is_probe, array_union({column_tiles}, {row_tiles}), {column_tiles})) AS tile"
    return members.selectExpr("signature", tile_expr, "doc_id", "component", "is_probe")


def _build_sets_and_bitmaps(
    batches: Batches, scheme: SignatureScheme
) -> Iterator[tuple]:
    """Yield each document's set with its size and parity bitmap.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    for batch in slice_batches(batches):
        for doc_id, elements in zip(
            batch["doc_id"].to_pylist(), scheme.sets(batch["text"])
        ):
            n_bits = max(
                64, 1 << (_BITMAP_BITS_PER_ELEMENT * len(elements)).bit_length()
            )
            parities = (
                np.bincount(elements.view(np.int64) % n_bits, minlength=n_bits) & 1
            )
            yield doc_id, len(elements), np.packbits(
                parities
            ).tobytes(), elements.tobytes()


def _fold_bitmap(bitmap: bytes, width: int) -> bytes:
    """XOR-fold a parity bitmap to ``width`` bytes, giving a narrower bitmap of the same set."""
    if len(bitmap) == width:
        return bitmap
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint8).reshape(-1, width)
    ).tobytes()


def _max_symmetric_difference(
    total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the largest symmetric difference ``threshold`` allows for two sets whose sizes sum to ``total_size``."""
    return (
        total_size
        * (threshold.denominator - threshold.numerator)
        // (threshold.denominator + threshold.numerator)
    )


def _find_candidate_pairs(
    tiles: DataFrame, bitmaps: SizedDataFrame, threshold: Fraction
) -> DataFrame:
    def compare_bitmaps(batches: Batches) -> Iterator[tuple]:
        for tile in group_sorted_rows(batches, key_columns=2):
            _, _, *scalar_columns, tile_bitmaps = zip(*tile)
            doc_ids, components, is_probe, sizes = map(np.array, scalar_columns)
            width = min(map(len, tile_bitmaps))
            folded = np.frombuffer(
                b"".join(_fold_bitmap(bitmap, width) for bitmap in tile_bitmaps),
                np.uint64,
            ).reshape(len(tile_bitmaps), -1)
            all_probes, step = np.flatnonzero(is_probe)[:, None], max(
                1, _COMPARED_BYTES // folded.nbytes
            )
            for probes in (
                all_probes[start : start + step]
                for start in range(0, len(all_probes), step)
            ):
                distances = np.bitwise_count(folded[probes] ^ folded).sum(
                    axis=2, dtype=np.int32
                )
                is_eligible = (components[probes] != components) & (
                    ~is_probe | (doc_ids[probes] < doc_ids)
                )
                is_within_bound = distances <= _max_symmetric_difference(
                    sizes[probes] + sizes, threshold
                )
                probe_idx, member_idx = np.nonzero(is_eligible & is_within_bound)
                yield from map(
                    sorted,
                    zip(
                        doc_ids[probes[probe_idx, 0]].tolist(),
                        doc_ids[member_idx].tolist(),
                    ),
                )

    keys = ["signature", "tile"]
    sorted_tiles = (
        lookup_join(tiles, bitmaps, ["doc_id"], "inner")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
    )
    return stash(
        map_to_rows(
            sorted_tiles, compare_bitmaps, "low bigint, high bigint", 10_000
        ).distinct()
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def verify(batches: Batches) -> Iterator[tuple]:
        for low, high, low_elements, high_elements in iter_rows(batches):
            merged = np.sort(np.frombuffer(low_elements + high_elements, np.uint64))
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            if len(merged) - 2 * overlap <= _max_symmetric_difference(
                len(merged), threshold
            ):
                yield low, high, overlap / (len(merged) - overlap)

    candidate_ids = pairs.selectExpr("explode(array(low, high)) AS doc_id").distinct()
    elements = materialize_with_size(
        lookup_join(
            sets.select("doc_id", "elements"), candidate_ids, ["doc_id"], "left_semi"
        ).distinct()
    )
    for side in ("low", "high"):
        pairs = lookup_join(
            pairs,
            elements._replace(rows=elements.rows.toDF(side, f"{side}_elements")),
            [side],
            "inner",
        )
    return stash(
        map_to_rows(pairs, verify, "low bigint, high bigint, jaccard double", 10_000)
    )
