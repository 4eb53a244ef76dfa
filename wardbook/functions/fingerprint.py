"""Row hashes for comparing wide rows without shuffling all their columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions import sql

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return two differently seeded 64-bit hashes of up to 63 columns, keyed by ``FINGERPRINT_COLUMNS``.

    Comparison is null-safe, and the hash includes a bitmask of the null columns. Fingerprints are only compared
    between rows with the same ID, so the risk of a 128-bit collision is negligible at any table size.
    """
    identifiers = [sql.identifier(column) for column in columns]
    hash_args = ", ".join(
        [sql.bit_set(f"{name} IS NULL" for name in identifiers), *identifiers]
    )
    return {
        hash_column: F.expr(f"xxhash64({seed}, {hash_args})")
        for seed, hash_column in enumerate(FINGERPRINT_COLUMNS)
    }
