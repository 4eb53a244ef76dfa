"""Test binary token records: exact round trips, shuffled reads and corruption detection."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import (
    create_documents_df,
    sort_by_id,
    edge_case_rows,
    generate_text,
)
from wardbook.llm import records


def test_records_round_trip_in_id_order_via_scan_and_index(
    spark, tmp_path, byte_tokenizer
):
    rows = [(7 * n % 50, generate_text(n, n)) for n in range(50)] + edge_case_rows()
    output_dir = tmp_path / "a data set"
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    manifest_df = records.write_records(
        create_documents_df(spark, rows),
        str(output_dir),
        byte_tokenizer,
        docs_per_shard=20,
    )
    assert manifest_df.count() == 3
    # Simulate a partial file left behind by a lost task.
    (output_dir / "shard-000001-lost.records").write_bytes(b"half a rec")

    doc_ids, texts = zip(*sort_by_id(rows))
    ids = [np.array([*tokenizer.encode(text).ids, 2], "<u4") for text in texts]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            map(bytes, ids),
        )
    )
    assert (
        records.read_records(spark, str(output_dir)).orderBy("start").collect()
        == expected
    )

    shuffled, same_seed, other_seed = (
        records.read_shuffled(spark, str(output_dir), seed).collect()
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed and expected != shuffled != other_seed
    assert sorted(shuffled, key=lambda row: row.start) == expected
    with pytest.raises(FileExistsError):
        records.write_records(
            create_documents_df(spark, rows), str(output_dir), byte_tokenizer
        )


def test_no_documents(spark, tmp_path, byte_tokenizer):
    assert (
        records.write_records(
            create_documents_df(spark, []), str(tmp_path), byte_tokenizer
        ).collect()
        == []
    )
    assert records.read_records(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("ids", "size"), [([1, 65_535], 30), ([1, 65_536], 34)])
def test_detects_bit_flip_and_truncation_at_every_offset(ids, size):
    record = records.serialize_record(-9, np.array(ids))
    doc_id, decoded_ids = records.read_record(pa.BufferReader(record))
    assert (doc_id, decoded_ids.tolist(), len(record)) == (-9, ids, size)
    for offset in range(size):
        # Deliberately corrupted records.
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(records.CorruptRecordError):
                records.read_record(pa.BufferReader(corrupted))


def test_masked_checksum_rotates_and_offsets_crc32():
    # The CRC-32 of these nine digits is 0xCBF43926.
    assert records.masked_checksum(b"123456789") == (
        (0x724D97E8 + 0xA282EAD8) % 2**32
    ).to_bytes(4, "little")
