"""Deterministic holdout splits and sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, pmod, xxhash64

FOLDS = 5
HASH_RANGE = 2**52


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a row is in the holdout set: one in five ids by CRC-32, plus null ids."""
    checksum = crc32(col(id_column).cast("string").cast("binary"))
    return coalesce(checksum % FOLDS == 0, lit(True))


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key``, independent of partitioning.

    Rows are prefiltered within each partition, so only slightly more than ``max_rows`` are shuffled.
    """
    key_hash = pmod(xxhash64(key), lit(HASH_RANGE))
    fraction = min(1.0, (1.2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
