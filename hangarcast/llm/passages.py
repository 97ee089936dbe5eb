"""Detect exact and near-duplicate passages across documents.

For each of several hash functions, a Cartesian tree over a document's shingle hashes groups its
subsequences by min-hash: all that contain a node and stay within its subtree share that node's
hash. Each such *compact window* is one row, so a document of n words produces about 2n / 50 rows
per hash function instead of n^2 subsequences. An interval join across the hash functions finds the
candidate *regions*, in which enough windows have a signature that occurs elsewhere. The remaining
steps are exact rather than probabilistic:

1. Each shingle in a region is tagged with ``club``, a hash of the set of regions that contain it
   (its *region set*), and ``holders``, the size of that set (its *frequency*).
2. Exact duplicates are linked to their first occurrence, which represents them in later steps. A
   passage that appears in a million documents therefore needs only a million links.
3. A passage and its source have a rarest shared shingle, and both consist mostly of shingles that
   are at least as frequent. So at each frequency level, the *segments* that are dense in such
   shingles are paired with all others that share a region set of that level. Common phrases are
   too short to be segments, and pairs with too little overlap to contain a passage are pruned.
4. Candidate pairs are verified by their exact Jaccard similarity.

In the DataFrames here, a window represents the minimum-length subsequences that begin in the byte
range [``start``, ``stop``); the last of them ends at ``end``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarcast.llm.arrays import (
    combine_hashes,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
)
from hangarcast.llm.characters import NON_SPACE, WordBatch
from hangarcast.llm.components import connected_components, spanning_forest_mask
from hangarcast.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_groups,
    map_slices,
    settle,
    sanitize_text,
)
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.runtime import release

# The low bits of a signature store the index of its hash function.
MAX_HASHES = 64
# Many versions of one text are split into blocks of about this size, which tasks compare pairwise.
BLOCK_BYTES = 250_000
# Windows and shingles are hash-partitioned by key into buckets of about this many rows.
BUCKET_ROWS = 400_000
PAIR = ["doc_id", "source_id"]
SPANS = ["start", "end", "source_start", "source_end"]

_WINDOW = ["signature", "doc_id", "start", "stop", "end"]
_TALLY = ["signature", "holders", "club", "before", "after"]
_MARK = ["holders", "club", "joins", "forks"]
_PASSAGE = [*PAIR, *SPANS, "n_words", "similarity"]
_LISTED = [
    "start",
    "end",
    "source_id",
    "source_start",
    "source_end",
    "n_words",
    "similarity",
]
_TYPES = {
    **dict.fromkeys(["signature", *PAIR, "club", "before", "after"], "long"),
    **dict.fromkeys(["surplus", "joins", "forks"], "boolean"),
    "similarity": "double",
    "windows": "array<struct<signature: long, start: int, stop: int, end: int, size: int>>",
    "segments": (
        "array<struct<start: int, end: int, passage: string, content: long, home: long, "
        "clubs: array<long>, shares: array<double>>>"
    ),
}
_DTYPES = {"long": np.int64, "int": np.int32, "boolean": np.bool_}
# Pairs with up to this many runs of shared shingles use vectorized verification.
_FEW_RUNS = 256
# The multiplier is odd, so it permutes 32-bit positions invertibly.
_SCRAMBLER = 0x9E3779B1
# Typical word length including its space. Only used to size the buckets.
_WORD_BYTES = 5
# Floating-point tolerance for bounds that are sums of fractions.
_ROUNDING = 1e-4


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for repeated passages and min-hash settings for the near-duplicate search.

    Words are split on whitespace and compared case-insensitively. A passage has at least
    ``min_words``, and its shingle set has a Jaccard similarity of at least ``similarity`` with its
    source's. The two are compared if ``votes`` of the ``hashes`` min-hashes match, regardless of
    other documents. The defaults give 99% recall for the shortest and least similar passage, and
    exact duplicates are always found.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    votes: int = 4

    def __post_init__(self) -> None:
        thresholds_valid = (
            1 <= self.shingle_words < self.min_words and 0 < self.similarity <= 1
        )
        if not (thresholds_valid and 1 <= self.votes <= self.hashes <= MAX_HASHES):
            raise ValueError(f"{self} is out of range")

    @property
    def min_shingles(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return the passages of ``text`` that also occur in a document with a smaller ``doc_id``.

    Each row has ``doc_id``, ``source_id``, the ``start`` and ``end`` of the passage and its source
    as UTF-8 byte offsets, ``n_words`` and ``similarity``. A passage has one row per earlier version
    that is similar but not identical, so n distinct versions can produce n^2 / 2 rows. An exact
    duplicate is linked to its first occurrence, whose links also apply to it. Passages may overlap,
    but one is dropped if it is contained in another with the same source document.
    Repeats within one document are ignored. Null ids and null, empty or short texts produce no
    passages. Rows are deduplicated by id, keeping the minimum text. Other columns are ignored.
    """
    return _drop_enclosed_passages(
        _find_repeat_links(_deduplicate_by_doc_id(docs), rule, _verify_candidates), PAIR
    ).select(*_PASSAGE)


def cluster_by_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Cluster documents by repeated passages, returning one row per ``doc_id``.

    ``class_id`` is the smallest id in the document's connected component, including its own.
    ``passages`` is a sorted list of the passages not contained in another of the same document,
    each with its earliest source, and ``repeated_bytes`` is the number of bytes they cover. The
    same pairs are verified as in ``find_repeated_passages``, but each task emits only the links
    that extend a cluster or the covered text. Rows with null ids are dropped.
    """
    texts = _deduplicate_by_doc_id(docs)
    links = settle(_find_repeat_links(texts, rule, _verify_for_clustering))
    clusters = connected_components(links.select(*PAIR).toDF("node", "parent"))
    passages_by_doc = _drop_enclosed_passages(links, ["doc_id"]).groupBy("doc_id")
    coverage = passages_by_doc.agg(
        F.sum(col("end") - greatest("start", "reached")).alias("repeated_bytes"),
        sort_array(collect_list(struct(*_LISTED))).alias("passages"),
    )
    labeled = texts.select("doc_id").join(
        clusters.toDF("doc_id", "class_id"), "doc_id", "left"
    )
    return labeled.join(coverage, "doc_id", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("repeated_bytes", lit(0)).alias("repeated_bytes"),
        coalesce("passages", array()).alias("passages"),
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages from ``text``, so each remains only in its first document.

    All rows and other columns are preserved, and a text without passages is unchanged.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = when(expr("start > since"), struct("since", col("start").alias("until")))
    retained_spans = (
        passages.withColumn("since", coalesce(prev_max_end, lit(0)))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(gap)).alias("stretches"), F.max("end").alias("tail")
        )
    )
    encoded_docs = docs.select(
        col("doc_id").cast("long"),
        sanitize_text("text").cast("binary").alias("content"),
        struct("*").alias("row"),
    )
    tail = struct(col("tail").alias("since"), F.length("content").alias("until"))
    parts = transform(
        array_append("stretches", tail),
        lambda span: substring("content", span.since + 1, span.until - span.since).cast(
            "string"
        ),
    )
    text = when(isnull("tail"), col("row.text")).otherwise(array_join(parts, ""))
    cleaned = col("row").withField("text", text).alias("row")
    return (
        skew_aware_join(encoded_docs, retained_spans, ["doc_id"], "left")
        .select(cleaned)
        .select("row.*")
    )


def cartesian_nodes(
    hashes: np.ndarray, ranges: np.ndarray, min_width: int
) -> np.ndarray:
    """Build a Cartesian tree per range and return the nodes spanning at least ``min_width``.

    Each column of the result is one node: its subtree start, its position and its subtree end.
    All trees are built together, top-down, one level at a time. Ties between equal hashes are
    broken by scrambled position, which keeps the trees of repetitive texts shallow.
    """
    low_mask = 2**32 - 1
    scrambled = np.arange(len(hashes) + 1, dtype=np.uint64) * _SCRAMBLER & low_mask
    keys = np.pad(hashes, (0, 1)) >> 32 << 32 | scrambled
    levels = [np.empty((3, 0), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= min_width]):
        min_keys = np.minimum.reduceat(keys, ranges.ravel())[::2]
        starts, ends = ranges.T
        pivots = (min_keys * pow(_SCRAMBLER, -1, 2**32) & low_mask).view(np.int64)
        levels.append(np.array([starts, pivots, ends]))
        ranges = np.column_stack([starts, pivots, pivots + 1, ends]).reshape(-1, 2)
    nodes = np.hstack(levels)
    return nodes[:, np.argsort(nodes[1])]


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    if texts.groupBy("doc_id").count().where("count > 1").count():
        texts = settle(texts.groupBy("doc_id").agg(F.min("text").alias("text")))
    return texts.withColumn("text", sanitize_text("text"))


def _find_repeat_links(
    texts: DataFrame, rule: PassageRule, verify: Callable[..., Columns]
) -> DataFrame:
    """Return links for exact duplicates and for the near duplicates ``verify`` finds per tile."""
    all_regions = _regions(texts, rule)
    duplicate_regions, regions = _split_exact_duplicates(all_regions, ["passage"], rule)
    release(all_regions)
    parts = _find_shared_parts(regions, rule)
    windows, segments = (
        parts.select("doc_id", inline(name)) for name in ("windows", "segments")
    )
    duplicate_segments, segments = _split_exact_duplicates(
        segments, ["content", "home"], rule
    )
    verify_chunks = partial(_verify_tiles_in_chunks, partial(verify, rule))
    near_duplicates = map_groups(
        _tiles(segments), ["tile"], ["doc_id"], verify_chunks, _build_schema(_PASSAGE)
    )
    return (
        near_duplicates.union(_merge_exact_repeats(windows, rule))
        .union(duplicate_regions)
        .union(duplicate_segments)
    )


def _regions(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the candidate regions of each document, with their text in ``passage``."""
    approx_words = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _WORD_BYTES
    buckets = 2 * approx_words * rule.hashes // (rule.min_shingles * BUCKET_ROWS) + 1
    build_windows = partial(_build_bucketed_windows, rule, buckets)
    drop_singletons = partial(_drop_singleton_windows, buckets)
    windows = map_slices(
        texts, "text", build_windows, _build_bucket_schema([*_WINDOW, "surplus"])
    )
    shared_windows = settle(
        map_groups(
            windows, ["bucket"], [], drop_singletons, _build_bucket_schema(_WINDOW)
        )
    )
    merge_windows = partial(_merge_windows_into_regions, rule)
    spans = map_groups(
        shared_windows,
        ["bucket"],
        [],
        merge_windows,
        _build_schema(["doc_id", "start", "end"]),
    )
    start, end = col("start"), col("end")
    passage = substring(col("text").cast("binary"), start + 1, end - start).cast(
        "string"
    )
    regions = settle(
        spans.join(texts, "doc_id").withColumn("passage", passage).drop("text")
    )
    release(shared_windows)
    return regions


def _drop_enclosed_passages(passages: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop passages contained in another with the same key.

    Adds ``reached``, the maximum ``end`` of the preceding passages with that key.
    """
    window_spec = Window.partitionBy(*key).orderBy(
        "start",
        desc("end"),
        "source_id",
        desc("similarity"),
        "source_start",
        desc("source_end"),
    )
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return passages.withColumn("reached", coalesce(prev_max_end, lit(0))).where(
        "end > reached"
    )


def _with_first_occurrence(spans: DataFrame, how: str = "inner") -> DataFrame:
    """Join each span whose text occurs in multiple documents to that text's first occurrence.

    ``signature`` must hash the whole text: a first occurrence cannot represent near duplicates.
    """
    location = struct("doc_id", "start", "stop", "end")
    first_occurrences = (
        spans.groupBy("signature")
        .agg(F.min(location).alias("first"), F.max("doc_id").alias("last_id"))
        .where("first.doc_id < last_id")
        .select("signature", "first.*")
        .toDF("signature", "source_id", "source_start", "source_stop", "source_end")
    )
    return skew_aware_join(spans, first_occurrences, ["signature"], how)


def _split_exact_duplicates(
    spans: DataFrame, content_cols: Sequence[str], rule: PassageRule
) -> tuple[DataFrame, DataFrame]:
    """Split spans into exact duplicates from earlier documents (as passages) and the rest."""
    hashed = spans.withColumns(
        {"signature": xxhash64(*content_cols), "stop": col("end")}
    )
    n_words = regexp_count("passage", lit(f"{NON_SPACE}+"))
    linked = settle(
        _with_first_occurrence(hashed, "left")
        .withColumn("n_words", when(expr("source_id < doc_id"), n_words))
        .withColumn("passage", when(isnull("n_words"), col("passage")))
    )
    duplicates = linked.where(col("n_words") >= rule.min_words).withColumn(
        "similarity", lit(1.0)
    )
    return duplicates.select(*_PASSAGE), linked.where(isnull("n_words")).select(
        *spans.columns
    )


def _find_shared_parts(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each region's exact-match candidate ``windows`` and near-match ``segments``.

    A shingle's ``joins`` flag is set unless the same word precedes it in every region, and
    ``forks`` unless the same word follows it. Shingles are pre-aggregated within each ``parcel``,
    a slice-sized batch of regions, so that a very common shingle does not skew a single task.
    """
    total_bytes = regions.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    batch_id = pmod("region", lit(total_bytes // SLICE_BYTES + 1)).cast("int")
    regions = regions.withColumn("region", xxhash64("doc_id", "start"))
    batches = regions.withColumn("parcel", batch_id).groupBy("parcel")
    buckets = total_bytes // (_WORD_BYTES * BUCKET_ROWS) + 1
    partial_counts = batches.applyInArrow(
        lambda batch: _count_shingle_occurrences(rule, buckets, batch),
        _build_bucket_schema([*_TALLY, "parcel"]),
    )
    shingle_stats = settle(
        map_groups(
            partial_counts,
            ["bucket"],
            [],
            _find_shared_shingles,
            _build_bucket_schema(["signature", *_MARK]),
        )
    )
    schema = _build_schema(["doc_id", "windows", "segments"])
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    parts = batches.cogroup(shingle_stats.groupBy("bucket")).applyInArrow(
        lambda batch, stats: pa.table(_parts(rule, batch, stats), schema=arrow_schema),
        schema,
    )
    parts = settle(parts)
    release(shingle_stats)
    return parts


def _merge_exact_repeats(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Merge matching windows into passages: first along the source, then across repeats of it."""
    links = _with_first_occurrence(windows).where("doc_id != source_id")
    merged = _merge_adjacent_windows(
        _merge_adjacent_windows(links, "source_stop"), "source_start"
    )
    n_words = (col("size") + rule.min_words - 1).cast("int")
    return merged.withColumns({"n_words": n_words, "similarity": lit(1.0)}).select(
        *_PASSAGE
    )


def _merge_adjacent_windows(links: DataFrame, resume_col: str) -> DataFrame:
    """Merge adjacent windows where ``source_start`` equals the previous one's ``resume_col``."""
    window_spec = Window.partitionBy(*PAIR).orderBy("start")
    is_contiguous = (lag("stop").over(window_spec) == col("start")) & (
        lag(resume_col).over(window_spec) == col("source_start")
    )
    return (
        links.withColumn("opens", when(is_contiguous, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(window_spec))
        .groupBy(*PAIR, "passage")
        .agg(
            *(
                (F.min if name.endswith("start") else F.max)(name).alias(name)
                for name in SPANS
            ),
            F.max("stop").alias("stop"),
            F.sum("size").alias("size"),
        )
        .drop("passage")
    )


def _tiles(segments: DataFrame) -> DataFrame:
    """Replicate segments so that any two that share a passage are colocated in one ``tile``.

    A tile is a pair of blocks: a segment's own ``block`` and an ``other``. Segments are blocked by
    their largest region set (``home``), so each shuffled copy serves many comparisons. A tile can
    contain a passage only if some segment's weights (``shares``) for the other block's region sets
    sum to at least 1.
    """
    segments = segments.withColumn("segment", xxhash64("doc_id", "start", "home"))
    n_blocks = ceil(F.sum(col("end") - col("start")) / BLOCK_BYTES).alias("blocks")
    memberships = skew_aware_join(
        segments, segments.groupBy("home").agg(n_blocks), ["home"]
    ).select(
        "segment",
        xxhash64("home", pmod("segment", "blocks")).alias("block"),
        inline(arrays_zip("clubs", "shares")).alias("club", "share"),
    )
    region_sets = memberships.groupBy("club").agg(
        collect_set("block").alias("others"), count("*").alias("size")
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    tile_assignments = (
        skew_aware_join(memberships, region_sets.where("size > 1"), ["club"])
        .repartition("segment")
        .select("segment", "block", "share", explode("others").alias("other"))
        .groupBy("segment", "block", "other")
        .agg(F.sum("share").alias("share"))
        .withColumn("tile", tile)
        .withColumn("best", F.max("share").over(Window.partitionBy("tile")))
        .where(col("best") >= 1 - _ROUNDING)
    )
    columns = "tile", "block", "other", "doc_id", "start", "passage", "clubs"
    return tile_assignments.join(segments, "segment").select(*columns)


def _build_bucketed_windows(
    rule: PassageRule, buckets: int, batch: pa.RecordBatch
) -> Columns:
    words = WordBatch(batch["text"].to_pylist(), NON_SPACE)
    shingles = ngram_hashes(words.hashes, rule.shingle_words)
    ranges = np.column_stack(
        [words.first_word[:-1], words.first_word[1:] - rule.shingle_words + 1]
    )
    parts = []
    for hash_idx in range(rule.hashes):
        hashes = mix64(shingles ^ mix64(hash_idx + 1))
        starts, pivots, ends = cartesian_nodes(hashes, ranges, rule.min_shingles)
        signatures = shingles[pivots].view(np.int64) & -MAX_HASHES | hash_idx
        first = np.maximum(starts, pivots - rule.min_shingles + 1)
        last = np.minimum(pivots, ends - rule.min_shingles)
        is_start = mark_run_starts(signatures, words.text_of[pivots])
        parts.append(
            [signatures[is_start], first[is_start], last[np.roll(is_start, -1)]]
        )
    signatures, first, last = np.hstack(parts)
    doc_ids = batch["doc_id"].to_numpy()[words.text_of[first]]
    (starts, ends), last_word = words.byte_spans(), last + rule.min_words - 1
    byte_offsets = starts[first], starts[last + 1], ends[last_word]
    # Two windows are enough to show that a signature is shared; salt the rest to avoid skew.
    is_surplus = ~_is_first_occurrence(signatures)
    is_surplus[is_surplus] = ~_is_first_occurrence(signatures[is_surplus])
    windows = dict(
        zip(_WINDOW, (signatures, doc_ids, *byte_offsets)), surplus=is_surplus
    )
    return _pack_buckets(
        windows, combine_hashes(signatures, (doc_ids + first) * is_surplus) % buckets
    )


def _drop_singleton_windows(buckets: int, rows: dict[str, np.ndarray]) -> Columns:
    """Drop windows with a unique signature (the majority) and rebucket the rest by document."""
    windows = _unpack_buckets(rows)
    is_shared = windows["surplus"] | pd.Index(windows["signature"]).duplicated(
        keep=False
    )
    windows = {name: windows[name][is_shared] for name in _WINDOW}
    windows["signature"] %= MAX_HASHES
    return _pack_buckets(windows, combine_hashes(windows["doc_id"]) % buckets)


def _pack_buckets(rows: dict[str, np.ndarray], bucket_ids: np.ndarray) -> Columns:
    """Pack each ``bucket`` into one row of binary columns, which is far cheaper to shuffle."""
    order = np.argsort(bucket_ids := bucket_ids.astype(np.int32))
    bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order)).astype(np.int32)
    buckets = {"bucket": bucket_ids[order[bucket_starts]]}
    for name, values in rows.items():
        values = values.astype(_dtype(name), copy=False)[order]
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        buckets[name] = pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers)
    return buckets


def _unpack_buckets(buckets: Columns) -> dict[str, np.ndarray]:
    names = (name for name in buckets if name != "bucket")
    return {
        name: np.frombuffer(b"".join(buckets[name]), _dtype(name)) for name in names
    }


def _merge_windows_into_regions(
    rule: PassageRule, buckets: dict[str, np.ndarray]
) -> Columns:
    """Merge windows into regions where those of at least ``rule.votes`` hash functions overlap.

    Windows from the same hash function never overlap, so only the latest window of each function
    can cover a given window's start.
    """
    windows = _unpack_buckets(buckets)
    order = np.argsort(pd.factorize(windows["doc_id"])[0] << 32 | windows["start"])
    windows = {name: values[order] for name, values in windows.items()}
    doc_ids = windows["doc_id"]
    starts = windows["start"]
    rows = np.arange(len(windows["start"]))
    probes = rows[np.roll(mark_run_starts(doc_ids, starts), -1)]
    hash_fn_mask = windows["signature"] % MAX_HASHES == np.arange(rule.hashes)[:, None]
    latest = np.maximum.accumulate(np.where(hash_fn_mask, rows, -1), axis=1)[:, probes]
    covers_probe = (latest >= 0) & (doc_ids[latest] == doc_ids[probes])
    covers_probe &= windows["stop"][latest] > starts[probes]

    selected = np.unique(latest[covers_probe & (covers_probe.sum(0) >= rule.votes)])
    doc_ids = doc_ids[selected]
    starts = starts[selected]
    is_start = mark_run_starts(doc_ids)
    doc_offsets = np.cumsum(is_start) << 32
    max_ends = (
        np.maximum.accumulate(doc_offsets + windows["end"][selected]) - doc_offsets
    )
    is_start[1:] |= starts[1:] > max_ends[:-1]
    return {
        "doc_id": doc_ids[is_start],
        "start": starts[is_start],
        "end": max_ends[np.roll(is_start, -1)],
    }


class _Shingles:
    """The concatenated shingles of several texts. ``offsets`` gives each text's start index.

    ``word`` is the index of a shingle's first word, and ``kind`` is an id shared by equal shingles
    within one text. ``least_variety`` is a per-text lower bound on the number of distinct shingles
    in a passage.
    """

    def __init__(self, texts: Sequence[str], rule: PassageRule):
        self.words = WordBatch(texts, NON_SPACE)
        self.tail = rule.shingle_words - 1
        self.sizes = np.diff(self.words.first_word) - self.tail
        self.offsets = lengths_to_offsets(self.sizes)
        self.text_of, self.word = expand_ranges(self.words.first_word[:-1], self.sizes)
        self.hashes = ngram_hashes(self.words.hashes, rule.shingle_words)[self.word]
        self.kind = pd.factorize(combine_hashes(self.hashes, self.text_of))[0]
        self.is_new = mark_run_starts(np.maximum.accumulate(self.kind))
        self.is_last = _is_first_occurrence(self.kind[::-1])[::-1]
        self.repeats = ~(self.is_new & self.is_last)
        self.repeats_before = lengths_to_offsets(self.repeats)
        duplicate_counts = np.bincount(self.text_of[~self.is_new], minlength=len(texts))
        self.least_variety = (rule.min_shingles - duplicate_counts).clip(1)

    def byte_spans(self, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's start and end byte offsets, given each text's start offset."""
        (starts, ends), base = self.words.byte_spans(), text_starts[self.text_of]
        return starts[self.word] + base, ends[self.word + self.tail] + base

    def text(self, first: int, last: int) -> str:
        """Return the text of shingles ``first`` through ``last``."""
        words = self.words
        start = words.starts[self.word[first]]
        end = words.ends[self.word[last] + self.tail]
        return words.codes[start:end].tobytes().decode("utf-32-le")

    def content(self, first: int, last: int, width: int) -> int:
        """Return a content hash of shingles ``first`` through ``last`` for deduplication.

        Periodic text hashes the same regardless of length, once ``width`` shingles fit from each
        word of its period: further repetitions add no new shingle sets.
        """
        hashes = self.hashes[first : last + 1]
        period = len(pd.unique(hashes))
        if np.array_equal(hashes[period:], hashes[:-period]):
            hashes = hashes[: period + max(period, width)]
        return combine_hashes(hashes, np.arange(len(hashes))).view(np.int64).sum()


def _count_shingle_occurrences(
    rule: PassageRule, buckets: int, regions: pa.Table
) -> pa.Table:
    """Count the regions containing each shingle in one batch, and record its adjacent words.

    An adjacent word is 0 at a region boundary, or if the shingle repeats within the region.
    """
    shingles = _Shingles(regions["passage"].to_pylist(), rule)
    words = np.pad(shingles.words.hashes, 1).view(np.int64)
    is_start = mark_run_starts(shingles.text_of)
    columns = (
        shingles.hashes.view(np.int64),
        np.ones(len(is_start), np.int32),
        regions["region"].to_numpy()[shingles.text_of],
        words[shingles.word] * ~(shingles.repeats | is_start),
        words[shingles.word + rule.shingle_words + 1]
        * ~(shingles.repeats | np.roll(is_start, -1)),
    )
    counts, _ = _aggregate_shingle_counts(
        {name: values[shingles.is_new] for name, values in zip(_TALLY, columns)}
    )
    counts["parcel"] = np.full(len(counts["signature"]), regions["parcel"][0].as_py())
    return pa.table(_pack_buckets(counts, counts["signature"] % buckets))


def _aggregate_shingle_counts(
    counts: dict[str, np.ndarray],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Aggregate by shingle, returning the totals and each input row's group index.

    Adjacent words that differ within a group are set to 0.
    """
    group_idx, signatures = pd.factorize(counts["signature"])
    frequencies, region_sets, before, after = np.zeros((4, len(signatures)), np.int64)
    frequencies[:] = np.bincount(group_idx, counts["holders"])
    np.bitwise_xor.at(region_sets, group_idx, counts["club"])
    for group_words, row_words in (before, counts["before"]), (after, counts["after"]):
        group_words[group_idx] = row_words
        group_words[group_idx[group_words[group_idx] != row_words]] = 0
    return (
        dict(zip(_TALLY, (signatures, frequencies, region_sets, before, after))),
        group_idx,
    )


def _find_shared_shingles(buckets: dict[str, np.ndarray]) -> Columns:
    """Return stats for shingles found in multiple regions, bucketed by each batch that has them."""
    totals, group_idx = _aggregate_shingle_counts(
        partial_counts := _unpack_buckets(buckets)
    )
    totals |= {"joins": totals["before"] == 0, "forks": totals["after"] == 0}
    is_shared = totals["holders"][group_idx] > 1
    group_idx, batch_ids = group_idx[is_shared], partial_counts["parcel"][is_shared]
    return _pack_buckets(
        {name: totals[name][group_idx] for name in ("signature", *_MARK)}, batch_ids
    )


def _parts(rule: PassageRule, batch: pa.Table, buckets: pa.Table) -> Columns:
    shingles = _Shingles(batch["passage"].to_pylist(), rule)
    stats = _unpack_buckets(buckets.to_pydict())
    stats_idx = pd.Index(stats["signature"]).get_indexer(shingles.hashes.view(np.int64))
    frequencies, region_sets, prev_varies, next_varies = (
        np.pad(stats[name], (0, 1))[stats_idx] for name in _MARK
    )
    starts, ends = shingles.byte_spans(batch["start"].to_numpy())

    first, last = _uniform_windows(
        shingles, frequencies > 0, prev_varies | np.roll(next_varies, 1), rule
    )
    signatures = combine_hashes(
        *(shingles.hashes[first + i] for i in range(rule.min_shingles))
    )
    byte_offsets = starts[first], starts[last + 1], ends[last + rule.min_shingles - 1]
    fields = signatures.view(np.int64), *byte_offsets, last - first + 1
    windows = pa.ListArray.from_arrays(
        np.searchsorted(first, shingles.offsets).astype(np.int32),
        pa.StructArray.from_arrays(
            fields, ["signature", "start", "stop", "end", "size"]
        ),
    )

    # Shingle frequency grows by a factor of four per level.
    levels = np.frexp(frequencies)[1] // 2
    segments = [[] for _ in range(len(batch))]
    for level in np.flatnonzero(np.bincount(levels[levels > 0])):
        weights = _shingle_weights(shingles, levels > level, rule)
        for low, high in _find_dense_spans(shingles, levels >= level, rule):
            if len(rarest := low + np.flatnonzero(levels[low : high + 1] == level)):
                unique_sets, set_idx = np.unique(
                    region_sets[rarest], return_inverse=True
                )
                blocking_key = region_sets[rarest[frequencies[rarest].argmax()]]
                keys = blocking_key, unique_sets, np.bincount(set_idx, weights[rarest])
                text = shingles.text(low, high), shingles.content(
                    low, high, rule.min_shingles
                )
                segments[shingles.text_of[low]].append(
                    (starts[low], ends[high], *text, *keys)
                )
    return {"doc_id": batch["doc_id"], "windows": windows, "segments": segments}


def _uniform_windows(
    shingles: _Shingles, is_shared: np.ndarray, is_branch: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last start of each window whose subsequences share one region set.

    The set changes only where the texts converge or diverge, so all its regions get the same
    windows.
    """
    cum_shared = lengths_to_offsets(is_shared)
    width = rule.min_shingles
    starts = np.flatnonzero(cum_shared[width:] - cum_shared[:-width] == width)
    starts = starts[shingles.text_of[starts] == shingles.text_of[starts + width - 1]]
    is_window_start = is_branch[starts] | is_branch[starts + width - 1]
    return starts[is_window_start], starts[np.roll(is_window_start, -1)]


def _find_dense_spans(
    shingles: _Shingles, is_shared: np.ndarray, rule: PassageRule
) -> Iterator[tuple[int, int]]:
    """Find and merge all spans with enough shared shingles to be a passage or a source.

    A span's shared shingles are bounded above by those seen by its end, minus those that last
    occur before its start. Its unshared shingles are bounded below by those that first occur in it.
    """
    positions = np.flatnonzero(is_shared)
    n_seen = np.cumsum(shingles.is_new[positions])
    n_ended = lengths_to_offsets(shingles.is_last[positions])[:-1]
    # Crossing a text boundary costs more than any span can gain.
    cost = np.cumsum(shingles.is_new & ~is_shared)[positions] * rule.similarity
    cost = cost + shingles.text_of[positions] * (len(is_shared) + 1)
    gain = 1 - rule.similarity
    suffix_max = np.maximum.accumulate((n_seen * gain - cost)[::-1])
    furthest = positions[::-1][
        np.searchsorted(suffix_max, n_ended * gain - cost - _ROUNDING)
    ]
    is_long_enough = (
        furthest - positions + 1 >= rule.similarity * rule.min_shingles - _ROUNDING
    )
    starts = positions[is_long_enough]
    max_ends = np.maximum.accumulate(furthest[is_long_enough])
    is_span_start = starts > np.append(-1, max_ends)[:-1]
    return zip(
        starts[is_span_start].tolist(), max_ends[np.roll(is_span_start, -1)].tolist()
    )


def _shingle_weights(
    shingles: _Shingles, is_more_frequent: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Compute weights such that a passage's rarest shared shingles sum to at least 1.

    Even if its source contains all its more frequent shingles, a span requires some number of
    other matches. A shingle's weight is the inverse of the minimum required by any span around it.
    """
    width = rule.min_shingles
    deltas = np.where(
        is_more_frequent, rule.similarity - 1, rule.similarity * shingles.is_new
    )
    # Offset each text so that no span gains by crossing a text boundary.
    prefix_sums = np.cumsum(deltas) + shingles.text_of * 2 * len(deltas)
    suffix_min = np.minimum.accumulate(prefix_sums[::-1])[::-1][width - 1 :]
    required = (
        suffix_min - np.maximum.accumulate(prefix_sums - deltas)[: len(suffix_min)]
    )
    required = np.pad(required, width - 1, constant_values=np.inf)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        required = np.minimum(required[:-shift], required[shift:])
        covered = covered + shift
    return 1 / required.clip(1)


def _verify_tiles_in_chunks(
    verify: Callable[..., Columns], rows: dict[str, np.ndarray]
) -> Columns:
    tile_starts = np.flatnonzero(mark_run_starts(rows["tile"]))
    offsets = lengths_to_offsets([len(passage) for passage in rows["passage"]])
    chunks = pairwise(
        [
            *tile_starts[mark_run_starts(offsets[tile_starts] // SLICE_BYTES)],
            len(rows["tile"]),
        ]
    )
    results = [
        verify({name: rows[name][low:high] for name in rows}) for low, high in chunks
    ]
    return {
        name: np.concatenate([result[name] for result in results]) for name in _PASSAGE
    }


def _verify_for_clustering(rule: PassageRule, rows: dict[str, np.ndarray]) -> Columns:
    """Verify tiles, keeping each document's maximal passages and a spanning forest of the links."""
    matches = _verify_candidates(rule, rows)
    doc_ids, source_ids, starts, ends, src_starts, src_ends, _, similarity = map(
        matches.get, _PASSAGE
    )
    order = np.lexsort(
        (-src_ends, src_starts, -similarity, source_ids, -ends, starts, doc_ids)
    )
    end_keys = (np.cumsum(mark_run_starts(doc_ids[order])) << 32) + ends[order]
    keep_mask = spanning_forest_mask(doc_ids, source_ids)
    keep_mask[order[mark_run_starts(np.maximum.accumulate(end_keys))]] = True
    return {name: values[keep_mask] for name, values in matches.items()}


def _verify_candidates(rule: PassageRule, rows: dict[str, np.ndarray]) -> Columns:
    """Return the passages in the tiles as columns, excluding those a source contains verbatim."""
    shingles = _Shingles(rows["passage"], rule)
    offsets = shingles.offsets
    codes = pd.factorize(shingles.hashes)[0]
    src_pos_by_code = np.full(len(codes), -1)
    matches = [np.empty((0, 5))]
    for source, candidates in _iter_candidate_pairs(rows):
        src_range = np.arange(*offsets[source : source + 2])
        doc_pos = expand_ranges(offsets[candidates], shingles.sizes[candidates])[1]
        src_pos_by_code[codes[src_range]] = src_range
        src_pos = src_pos_by_code[codes[doc_pos]]
        src_pos_by_code[codes[src_range]] = -1
        spans, fallback_rows = _find_aligned_spans(
            shingles, doc_pos[src_pos >= 0], src_pos[src_pos >= 0], rule
        )
        matches.append(spans)
        for row in fallback_rows:
            doc = shingles.hashes[offsets[row] : offsets[row + 1]]
            src = shingles.hashes[src_range]
            for *bounds, similarity in _find_similar_spans(doc, src, rule):
                if (
                    similarity < 1
                    or doc[bounds[0] : bounds[1] + 1].tobytes() not in src.tobytes()
                ):
                    matches.append(
                        [*(bounds + offsets[[row, row, source, source]]), similarity]
                    )

    table = np.vstack(matches).T
    first, last, low, high = table[:4].astype(np.int64)
    doc_ids, (starts, ends) = rows["doc_id"][shingles.text_of], shingles.byte_spans(
        rows["start"]
    )
    byte_offsets = starts[first], ends[last], starts[low], ends[high]
    n_words = last - first + rule.shingle_words
    return dict(
        zip(
            _PASSAGE,
            (doc_ids[first], doc_ids[low], *byte_offsets, n_words, table[4].copy()),
        )
    )


def _iter_candidate_pairs(
    rows: dict[str, np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each source row with its candidate rows.

    Candidates come from later documents in the tile's other block and share a region set with it.
    """
    doc_ids = rows["doc_id"]
    tile_starts = np.flatnonzero(mark_run_starts(rows["tile"])).tolist()
    for low, high in pairwise([*tile_starts, len(doc_ids)]):
        # Inverted index: block -> region set -> bitmap of rows.
        bitmaps = defaultdict(lambda: defaultdict(int))
        for row in reversed(range(low, high)):
            own_block = bitmaps[rows["block"][row]]
            other_block = bitmaps[rows["other"][row]]
            row_bit, matches = 1 << (row - low), 0
            for region_set in rows["clubs"][row].tolist():
                matches |= other_block[region_set]
                own_block[region_set] |= row_bit
            if matches:
                bits = np.frombuffer(
                    matches.to_bytes((high - low + 7) // 8, "little"), np.uint8
                )
                candidates = low + np.flatnonzero(
                    np.unpackbits(bits, bitorder="little")
                )
                yield row, candidates[doc_ids[candidates] > doc_ids[row]]


def _find_aligned_spans(
    shingles: _Shingles, doc_pos: np.ndarray, src_pos: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Find inexact matches of many texts against one source: a vectorized ``_find_similar_spans``.

    ``doc_pos`` and ``src_pos`` locate the shared shingles in the texts and in the source. If no
    shingle repeats and the shared ones are in the same order, similarity follows from lengths
    alone. Other texts, and those with many runs, are returned separately for fallback verification,
    unless they share too few shingles for even the span with the fewest distinct shingles.
    """
    is_start = mark_run_starts(
        shingles.text_of[doc_pos], doc_pos - np.arange(len(doc_pos)), src_pos - doc_pos
    )
    run_offsets = np.append(np.flatnonzero(is_start), len(doc_pos))
    doc_starts = doc_pos[run_offsets[:-1]]
    src_starts = src_pos[run_offsets[:-1]]
    doc_ends = doc_pos[run_offsets[1:] - 1]
    src_ends = src_pos[run_offsets[1:] - 1]
    text_ids = shingles.text_of[doc_starts]
    runs = np.arange(len(doc_starts))
    remaining_runs = np.searchsorted(text_ids, text_ids, "right") - runs
    last_run = runs + remaining_runs - 1
    cum_repeats = shingles.repeats_before
    is_unaligned = (remaining_runs > 1) & (np.roll(src_starts, -1) < src_ends)
    for starts, ends in (doc_starts, doc_ends), (src_starts, src_ends):
        is_unaligned |= cum_repeats[ends[last_run] + 1] > cum_repeats[starts]
    skipped_ids = np.unique(text_ids[is_unaligned | (remaining_runs > _FEW_RUNS)])
    first_run = np.searchsorted(text_ids, skipped_ids)
    n_shared = run_offsets[last_run[first_run] + 1] - run_offsets[first_run]
    fallback_ids = skipped_ids[
        n_shared / shingles.least_variety[skipped_ids] >= rule.similarity
    ]

    run, end_run = expand_ranges(runs, remaining_runs * ~np.isin(text_ids, skipped_ids))
    overlap = run_offsets[end_run + 1] - run_offsets[run]
    length = doc_ends[end_run] - doc_starts[run] + 1
    similarity = overlap / (length + src_ends[end_run] - src_starts[run] + 1 - overlap)
    matches = np.flatnonzero(
        (length >= rule.min_shingles) & (similarity >= rule.similarity)
    )
    longest = matches[np.roll(mark_run_starts(run[matches]), -1)]
    maximal = longest[
        mark_run_starts(np.maximum.accumulate(end_run[longest]))
        & (similarity[longest] < 1)
    ]
    run, end_run = run[maximal], end_run[maximal]
    columns = (
        doc_starts[run],
        doc_ends[end_run],
        src_starts[run],
        src_ends[end_run],
        similarity[maximal],
    )
    return np.column_stack(columns), fallback_ids


def _find_similar_spans(
    own: np.ndarray, other: np.ndarray, rule: PassageRule
) -> Iterator[tuple]:
    """Yield each passage's first and last shingle in ``own`` and ``other``, and its similarity.

    A span runs from one shared shingle to another, and a passage is a similar span not contained
    in any other. Extending a span over the rest of a run of shared shingles never lowers its
    similarity, so passages start and end on run boundaries.
    """
    src_pos, is_unique = _find_first_occurrence(own, other)
    doc_pos = np.flatnonzero(src_pos >= 0)
    anchors = np.flatnonzero(is_unique)
    if not len(doc_pos) or doc_pos[-1] - doc_pos[0] + 1 < rule.min_shingles:
        return
    if len(anchors):
        # Align each shingle that repeats in the source with the last one that is unique there.
        anchor = anchors[(np.searchsorted(anchors, doc_pos, "right") - 1).clip(0)]
        src_pos[doc_pos] = (src_pos[anchor] + doc_pos - anchor).clip(0, len(other) - 1)
    full_span = doc_pos[0], doc_pos[-1], src_pos[doc_pos].min(), src_pos[doc_pos].max()
    if (similarity := _jaccard(own, other, *full_span)) >= rule.similarity:
        yield *full_span, similarity
    else:
        yield from _find_maximal_spans(own, other, src_pos, rule)


def _find_maximal_spans(
    own: np.ndarray, other: np.ndarray, src_pos: np.ndarray, rule: PassageRule
) -> Iterator[tuple]:
    """Yield the longest similar span starting at each run, if it extends past the earlier spans.

    Each span is compared with two source ranges: the one covering all its shared shingles, and the
    one between its endpoints, which excludes phrases moved in from elsewhere. A comparison is
    skipped only if an upper bound on the similarity is below the threshold, or if a wider span has
    the same shingle sets on both sides.
    """
    is_shared = src_pos >= 0
    doc_pos = np.flatnonzero(src_pos >= 0)
    is_start = mark_run_starts(
        doc_pos - np.arange(len(doc_pos)), src_pos[doc_pos] - doc_pos
    )
    doc_starts = doc_pos[is_start]
    doc_ends = doc_pos[np.roll(is_start, -1)]
    src_starts = src_pos[doc_starts]
    src_ends = src_pos[doc_ends]
    doc_previous = _previous_occurrence(own)
    src_previous = _previous_occurrence(other)
    cum_shared = lengths_to_offsets(is_shared)
    cum_doc_only = lengths_to_offsets((doc_previous < 0) & ~is_shared)
    cum_src_only = lengths_to_offsets(
        (src_previous < 0) & (_find_first_occurrence(other, own)[0] < 0)
    )
    max_end = -1
    is_distinct = mark_run_starts(src_starts, src_ends) | _drops_shingle_mask(
        doc_previous, doc_starts, rule
    )
    for run in np.flatnonzero(is_distinct):
        first, last = doc_starts[run], doc_ends[run:]
        min_end = max(max_end + 1, first + rule.min_shingles - 1)
        if last[-1] < min_end:
            break
        low = np.array(
            [
                np.minimum.accumulate(src_starts[run:]),
                np.full(len(last), src_starts[run]),
            ]
        )
        high = np.array(
            [np.maximum.accumulate(src_ends[run:]), src_ends[run:].clip(src_ends[run])]
        )
        overlap = cum_shared[last + 1] - cum_shared[first]
        n_unshared = (
            cum_doc_only[last + 1]
            - cum_doc_only[first]
            + cum_src_only[high + 1]
            - cum_src_only[low]
        )
        is_feasible = (last >= min_end) & (
            overlap / (overlap + n_unshared) >= rule.similarity
        )
        if not is_feasible.any():
            continue
        # Counting distinct shingles costs more, but keeps the bound tight for repetitive texts.
        end, variant = np.nonzero(is_feasible.T)
        last, low, high, n_unshared = (
            last[end],
            low[variant, end],
            high[variant, end],
            n_unshared[variant, end],
        )
        span = slice(first, last[-1] + 1)
        is_new = doc_previous[span] < first
        n_doc, overlap = (
            np.cumsum(mask)[last - first] for mask in (is_new, is_new & is_shared[span])
        )
        n_src = np.cumsum(
            src_previous[src_starts[run] : high.max() + 1] < src_starts[run]
        )[high - src_starts[run]]
        overlap = np.minimum(overlap, n_src + src_starts[run] - low)
        upper_bound = overlap / np.maximum(
            overlap + n_unshared, n_doc + n_src - overlap
        )
        is_candidate = upper_bound >= rule.similarity
        while is_candidate.any():
            idx = np.flatnonzero(is_candidate)[-1]
            bounds = first, last[idx], low[idx], high[idx]
            if (similarity := _jaccard(own, other, *bounds)) >= rule.similarity:
                yield *bounds, similarity
                max_end = last[idx]
                break
            # Spans with the same start and distinct count have the same shingle set.
            is_candidate &= (
                (n_doc != n_doc[idx]) | (n_src != n_src[idx]) | (low != low[idx])
            )


def _drops_shingle_mask(
    previous: np.ndarray, starts: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Mark the starts whose shortest passage lacks a shingle seen since the previous start."""
    next_pos = np.full(len(previous), len(previous) + rule.min_shingles)
    next_pos[previous[previous >= 0]] = np.flatnonzero(previous >= 0)
    max_next_pos = np.maximum.reduceat(next_pos, starts)[:-1]
    return np.append(True, max_next_pos >= starts[1:] + rule.min_shingles)


def _jaccard(
    own: np.ndarray, other: np.ndarray, first: int, last: int, low: int, high: int
) -> float:
    spans = own[first : last + 1], other[low : high + 1]
    sorted_arrays = map(np.sort, (*spans, np.concatenate(spans)))
    n_own, n_other, n_union = (
        np.count_nonzero(arr[1:] != arr[:-1]) + 1 for arr in sorted_arrays
    )
    return (n_own + n_other - n_union) / n_union


def _is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each value."""
    return ~pd.Index(values).duplicated()


def _previous_occurrence(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    previous = np.full(len(values), -1)
    sorted_values = np.sort(values)
    if len(duplicate_idx := np.flatnonzero(sorted_values[1:] == sorted_values[:-1])):
        order = np.argsort(values, kind="stable")
        previous[order[duplicate_idx + 1]] = order[duplicate_idx]
    return previous


def _find_first_occurrence(
    targets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's first index in ``values`` (or -1) and whether it occurs exactly once."""
    order = np.argsort(values)
    run_starts = np.flatnonzero(mark_run_starts(values[order]))
    first = np.minimum.reduceat(order, run_starts)
    last = np.maximum.reduceat(order, run_starts)
    idx = np.searchsorted(values[first[:-1]], targets)
    found = values[first[idx]] == targets
    return np.where(found, first[idx], -1), found & (first == last)[idx]


def _build_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} {_TYPES.get(name, 'int')}" for name in names)


def _build_bucket_schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _dtype(name: str) -> type:
    return _DTYPES[_TYPES.get(name, "int")]
