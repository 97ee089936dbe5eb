"""SimHash near-duplicate detection, comparing 64 fingerprints at a time using bit planes.

If the bits are split into ``radius + 2`` blocks, two fingerprints within Hamming distance
``radius`` differ in at most ``radius`` blocks. Each choice of ``radius`` blocks defines a *mask* of
bits that may differ, and fingerprints that match outside a mask share a bucket. Oversized buckets
are split recursively in the same way, which keeps buckets small without losing any matches.
Identical fingerprints are deduplicated before the search.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    isnull,
    lit,
    struct,
    xxhash64,
)

from hangarcast.llm.arrays import UINT64_MASK, mark_run_starts, expand_ranges
from hangarcast.llm.components import EDGE_SCHEMA, connected_components, star_edges
from hangarcast.llm.tasks import (
    Columns,
    apply_arrow_udf,
    map_groups,
    settle,
    sanitize_text,
)
from hangarcast.operators.hot_keys import skew_aware_join

SHINGLE_WORDS = 3
RADIUS = 2
# The number of masks grows rapidly with the radius, and larger radii match unrelated texts.
MAX_RADIUS = 7
BUCKET_ROWS = 1024
HASH_SEED = 42
BITS = 64
SHINGLES_PER_CHUNK = 60_000
# Bit planes to process between pruning blocks that have no fingerprint left within the radius.
PLANES_PER_CHECK = 8


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text`` and its ``component_id``.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the minimum
    ``doc_id`` in the connected component, or null if all its ids are null. Null and blank texts
    have fingerprint 0 and are linked like any other. There is one output row per input row,
    including duplicate rows and null ids. Other columns are ignored. ``bucket_rows`` only affects
    performance.
    """
    fingerprint_column = fingerprint(docs.sparkSession, "text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = settle(docs.select("doc_id", fingerprint_column))
    distinct_df = _with_component_roots(
        fingerprints_df, col("doc_id"), radius, bucket_rows
    )
    component_ids = distinct_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components = skew_aware_join(distinct_df, component_ids, ["root"]).drop(
        "root", "first"
    )
    return skew_aware_join(fingerprints_df, components, ["fingerprint"]).select(
        *fingerprints_df.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Deduplicate to exactly one row per ``find_near_duplicates`` group, keeping all columns.

    The row with the minimum ``doc_id`` is kept, with nulls ordered last. Ties between rows with the
    same id and text are broken arbitrarily. Null and blank texts form one group.
    """
    key = concat_ws(":", "doc_id", xxhash64("text")).alias("key")
    fingerprint_column = fingerprint(docs.sparkSession, "text", shingle_words).alias(
        "fingerprint"
    )
    fingerprints_df = settle(docs.select("doc_id", key, fingerprint_column))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "key")
    distinct_df = _with_component_roots(fingerprints_df, sort_key, radius, bucket_rows)
    keys_to_keep = distinct_df.groupBy("root").agg(F.min("first")["key"].alias("key"))
    unique_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return unique_docs.join(keys_to_keep, "key", "left_semi").select("row.*")


def fingerprint(
    spark: SparkSession, text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a long: the strict bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words is a single shingle. A text with no
    words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _bitwise_majority(_shingle_hashes(t, shingle_words))
            for t in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return apply_arrow_udf(
        spark, fingerprint_batch, "long", sanitize_text(text).cast("binary")
    )


def link_fingerprints(
    fingerprints_df: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return enough edges to connect all distinct ``fingerprint`` pairs within ``radius`` bits."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}")
    bucket_keys = ["mask", "agreed"]
    # A mask with fewer bits cannot be split, but its bucket is small regardless of the data.
    is_splittable = bit_count("mask") >= radius + 2
    is_oversized = (col("count") > bucket_rows) & is_splittable
    pending_df, masks = fingerprints_df.select(
        "fingerprint", lit(-1).cast("long").alias("mask")
    ), [-1]
    bucketed_dfs = []
    while masks:
        submasks_json = lit(
            json.dumps({mask: _narrower_masks(mask, radius) for mask in masks})
        )
        submasks = from_json(submasks_json, "map<string, array<long>>")[
            col("mask").cast("string")
        ]
        fixed_bits = col("fingerprint").bitwiseAND(bitwise_not("mask"))
        entries = pending_df.select("fingerprint", explode(submasks).alias("mask"))
        entries = entries.withColumn("agreed", fixed_bits)
        bucket_sizes = entries.groupBy(*bucket_keys).count().filter("count > 1")
        entries_with_size = settle(skew_aware_join(entries, bucket_sizes, bucket_keys))
        bucketed_dfs.append(entries_with_size.filter(~is_oversized).drop("count"))
        pending_df = entries_with_size.filter(is_oversized)
        masks = [row.mask for row in pending_df.select("mask").distinct().collect()]
    find_edges = partial(_link_within_buckets, radius=radius)
    return map_groups(
        reduce(DataFrame.unionByName, bucketed_dfs),
        bucket_keys,
        [],
        find_edges,
        EDGE_SCHEMA,
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < ends[i]`` whose unsigned fingerprints are within ``radius`` bits.

    Bit plane ``p`` of a block holds bit ``p`` of its 64 fingerprints, one per lane. Each probe is
    compared with a whole block at once, accumulating the 64 Hamming distances in vertical counters.
    The counters are initialized so that they overflow when a distance exceeds the radius.
    """
    planes = _to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    probe, block = expand_ranges(starts // BITS, block_counts)
    active_lanes = _low_bits_mask(ends[probe] - block * BITS) & ~_low_bits_mask(
        probe + 1 - block * BITS
    )
    counter_bits = range(max(radius.bit_length(), 1))
    counters = np.array(
        [
            np.full_like(active_lanes, UINT64_MASK * (~radius >> bit & 1))
            for bit in counter_bits
        ]
    )
    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        probe_values = fingerprints[probe]
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[bit, block] ^ (probe_values >> bit & 1) * UINT64_MASK
                for bit in (plane, plane + 1)
            )
            # Accumulate two difference planes at a time with a carry-save adder.
            carry = (diff_a & diff_b) | ((diff_a ^ diff_b) & counters[0])
            counters[0] ^= diff_a ^ diff_b
            for counter in counters[1:]:
                counter[:], carry = counter ^ carry, counter & carry
            active_lanes &= ~carry
        is_active = active_lanes != 0
        probe, block, active_lanes, counters = (
            probe[is_active],
            block[is_active],
            active_lanes[is_active],
            counters[:, is_active],
        )
    matches, lane = np.nonzero(_unpack_bits(active_lanes))
    return probe[matches], block[matches] * BITS + lane


def _with_component_roots(
    df: DataFrame, sort_key: Column, radius: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` sort key and its component's ``root``."""
    distinct_df = settle(df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")))
    roots = connected_components(link_fingerprints(distinct_df, radius, bucket_rows))
    joined_df = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[int]:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))


def _bitwise_majority(hashes: Iterator[int]) -> bytes:
    bit_counts, total = np.zeros(BITS, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += _unpack_bits(chunk).sum(0, dtype=np.uint16)
        total += len(chunk)
    return np.packbits(2 * bit_counts > total, bitorder="little").tobytes()


def _narrower_masks(mask: int, radius: int) -> list[int]:
    set_bits = [bit for bit in range(BITS) if mask >> bit & 1]
    bit_values = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in set_bits]
    block_masks = [
        sum(bit_values[offset :: radius + 2]) for offset in range(radius + 2)
    ]
    return [sum(subset) for subset in combinations(block_masks, radius)]


def _link_within_buckets(entries: dict[str, np.ndarray], radius: int) -> Columns:
    fingerprints = entries["fingerprint"]
    is_bucket_start = mark_run_starts(entries["mask"], entries["agreed"])
    ends = np.append(np.flatnonzero(is_bucket_start), len(fingerprints))[
        np.cumsum(is_bucket_start)
    ]
    left, right = find_close_pairs(fingerprints.view(np.uint64), ends, radius)
    return star_edges(fingerprints[left], fingerprints[right])


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    transposed_bits = _unpack_bits(
        np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    ).T
    return np.ascontiguousarray(
        np.packbits(transposed_bits, axis=1, bitorder="little")
    ).view(np.uint64)


def _low_bits_mask(count: np.ndarray) -> np.ndarray:
    return np.array([(1 << n_bits) - 1 for n_bits in range(BITS + 1)], np.uint64)[
        count.clip(0, BITS)
    ]
