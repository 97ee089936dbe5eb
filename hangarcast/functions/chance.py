"""Deterministic random numbers derived from row keys, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def deterministic_uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniform value in [0, 1). Different salts give independent values.

    Unlike ``rand(seed)``, the result is stable across reruns, task retries and file layouts.
    """
    return shiftrightunsigned(xxhash64(lit(f"{salt}|{seed}"), *key_cols), 11) / 2.0**53
