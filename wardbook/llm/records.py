"""Read and write token ids as length-delimited binary records, with an offset index for random access.

A dataset is a directory. Each shard of consecutive documents has two files, and all numbers are little-endian::

    *.records   per document: uint64 payload length, uint32 masked checksum of those 8 bytes, payload,
                uint32 masked checksum of the payload
                payload: bool has id, int64 doc_id, uint8 bytes per token (2 or 4), the token ids
    *.index     per document: int64 byte offset, int64 byte size, int64 token offset within the shard

The Parquet table ``manifest`` lists the shards and is written last. Every task attempt writes uniquely named files, so
output from failed or duplicate attempts is never referenced. Executors access the directory through ``pyarrow.fs``.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.batches import Batches, map_to_columns, map_to_rows, iter_rows
from wardbook.llm.shards import DOCS_PER_SHARD, group_by_shard, shard_and_sort
from wardbook.llm.tokenizing import TOKEN_ID, broadcast_tokenizer, encode_documents
from wardbook.storage import files
from wardbook.storage.scratch import short_lived_stashes, stash

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEADER = struct.Struct("<?qB")
_INDEX_ENTRY = struct.Struct("<qqq")
# Constant added to the rotated CRC to mask it, as in the Snappy framing format.
_MASK_DELTA = 0xA282EAD8

_BUFFER_BYTES = 2**20
_RECORDS_PER_FETCH = 1_024
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, tokens binary"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(content: bytes) -> bytes:
    """Compute a CRC-32, rotated and offset so that it stays reliable for data with embedded checksums."""
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def serialize_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one document as a record, using two bytes per token id if all fit and four otherwise."""
    width = 2 if token_ids.max(initial=0) < 2**16 else 4
    payload = (
        _PAYLOAD_HEADER.pack(doc_id is not None, doc_id or 0, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def read_record(stream: pa.NativeFile) -> tuple[int | None, np.ndarray]:
    """Read the record at the current stream position and return its ``doc_id`` and token ids."""

    def read_and_verify(size: int) -> bytes:
        content = stream.read(size)
        if len(content) != size or stream.read(_CHECKSUM.size) != masked_checksum(
            content
        ):
            raise CorruptRecordError(
                "a record is cut off or does not match its checksum"
            )
        return content

    payload = read_and_verify(*_LENGTH.unpack(read_and_verify(_LENGTH.size)))
    has_id, doc_id, width = _PAYLOAD_HEADER.unpack_from(payload)
    token_ids = np.frombuffer(payload, f"<u{width}", offset=_PAYLOAD_HEADER.size)
    return doc_id if has_id else None, token_ids.astype(TOKEN_ID)


def write_records(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int = 2,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the records in ascending ``doc_id`` order and return the manifest.

    Each row of ``docs`` becomes one record, including duplicates. Null ids sort first and ties are broken by text. A
    null or empty text produces only the end id, and empty input produces an empty manifest. An existing dataset is
    never overwritten.
    """
    spark = docs.sparkSession
    if files.exists(spark, _manifest_path(dataset_dir)):
        raise FileExistsError(f"{dataset_dir} already holds a data set")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    write_shard = partial(
        _write_shard,
        uri=_resolve_uri(spark, dataset_dir),
        tokenizer=tokenizer,
        end_id=end_id,
    )
    schema = "shard int, name string, n_records bigint, n_bytes bigint, n_tokens bigint"
    with short_lived_stashes(spark):
        shards = stash(
            map_to_rows(shard_and_sort(docs, docs_per_shard), write_shard, schema)
        )
        # The shard count is bounded, so a single-partition window is safe.
        token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shards.withColumn("first_token", token_offset).write.parquet(
            _manifest_path(dataset_dir)
        )
    return read_manifest(spark, dataset_dir)


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per ``shard``: base file ``name``, ``n_records``, ``n_bytes``, ``n_tokens`` and ``first_token``."""
    return spark.read.parquet(_manifest_path(dataset_dir))


def read_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Scan a dataset and verify every checksum.

    Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``, and ``tokens`` as
    little-endian unsigned 32-bit ids.
    """
    return map_to_rows(
        _partition_manifest_by_shard(spark, dataset_dir),
        partial(_scan_records, uri=_resolve_uri(spark, dataset_dir)),
        _DOCUMENT_SCHEMA,
    )


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read one row per record: shard ``name``, byte ``offset`` and ``size`` in the shard, and token offset ``start``."""
    schema = "name string, offset bigint, size bigint, start bigint"
    return map_to_columns(
        _partition_manifest_by_shard(spark, dataset_dir),
        partial(_scan_index, uri=_resolve_uri(spark, dataset_dir)),
        schema,
    )


def read_shuffled(spark: SparkSession, dataset_dir: str, seed: int) -> DataFrame:
    """Return the rows of :func:`read_records` in an order determined by ``seed``. Only the index is shuffled."""
    uri = _resolve_uri(spark, dataset_dir)

    def fetch_partition(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), _RECORDS_PER_FETCH):
                yield from _fetch_records(
                    uri, list(iter_rows([batch.slice(offset, _RECORDS_PER_FETCH)]))
                )

    return map_to_rows(
        read_index(spark, dataset_dir).orderBy(F.xxhash64(F.lit(seed), "start")),
        fetch_partition,
        _DOCUMENT_SCHEMA,
    )


def _write_shard(
    batches: Batches, uri: str, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple]:
    for shard, texts in group_by_shard(batches):
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        n_records = n_bytes = n_tokens = 0
        with _open_output_stream(
            uri, f"{name}.records"
        ) as records_file, _open_output_stream(uri, f"{name}.index") as index_file:
            for encoded in encode_documents(texts, tokenizer.value, end_id):
                for doc_id, token_ids in zip(
                    encoded.doc_ids, np.split(encoded.ids, encoded.borders[1:-1])
                ):
                    size = records_file.write(serialize_record(doc_id, token_ids))
                    index_file.write(_INDEX_ENTRY.pack(n_bytes, size, n_tokens))
                    n_records, n_bytes, n_tokens = (
                        n_records + 1,
                        n_bytes + size,
                        n_tokens + len(token_ids),
                    )
        yield shard, name, n_records, n_bytes, n_tokens


def _scan_records(shards: Batches, uri: str) -> Iterator[tuple]:
    for name, n_records, start in iter_rows(shards):
        with pa.BufferedInputStream(
            _open_input_file(uri, f"{name}.records"), _BUFFER_BYTES
        ) as records_file:
            for _ in range(n_records):
                doc_id, token_ids = read_record(records_file)
                yield doc_id, start, len(token_ids), token_ids.tobytes()
                start += len(token_ids)


def _scan_index(shards: Batches, uri: str) -> Iterator[list]:
    for name, _, first_token in iter_rows(shards):
        with _open_input_file(uri, f"{name}.index") as index_file:
            while chunk := index_file.read(_INDEX_ENTRY.size * 2**16):
                offsets, sizes, starts = np.frombuffer(chunk, "<i8").reshape(-1, 3).T
                yield [[name] * len(offsets), offsets, sizes, starts + first_token]


def _fetch_records(uri: str, entries: list[tuple]) -> list[tuple]:
    """Fetch the documents for the given index entries, preserving their order and opening each file once."""
    docs_by_start = {}
    for name, shard_entries in groupby(sorted(entries), itemgetter(0)):
        with _open_input_file(uri, f"{name}.records") as records_file:
            for _, offset, size, start in shard_entries:
                doc_id, token_ids = read_record(
                    pa.BufferReader(records_file.read_at(size, offset))
                )
                docs_by_start[start] = (
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids.tobytes(),
                )
    return [docs_by_start[start] for *_, start in entries]


def _partition_manifest_by_shard(spark: SparkSession, dataset_dir: str) -> DataFrame:
    manifest = read_manifest(spark, dataset_dir)
    return manifest.repartitionById(max(1, manifest.count()), "shard").select(
        "name", "n_records", "first_token"
    )


def _manifest_path(dataset_dir: str) -> str:
    return f"{dataset_dir.rstrip('/')}/manifest"


def _resolve_uri(spark: SparkSession, dataset_dir: str) -> str:
    fs, path = files.hadoop_path(spark, dataset_dir)
    return fs.makeQualified(path).toUri().toASCIIString()


def _open_output_stream(uri: str, name: str) -> pa.NativeFile:
    fs, dataset_dir = FileSystem.from_uri(uri)
    fs.create_dir(dataset_dir)
    return fs.open_output_stream(
        f"{dataset_dir}/{name}", compression=None, buffer_size=_BUFFER_BYTES
    )


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    fs, dataset_dir = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{dataset_dir}/{name}")
