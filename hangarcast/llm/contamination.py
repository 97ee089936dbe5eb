"""Detect benchmark contamination in documents using word-level edit distance.

The CGK embedding is a random walk over a sequence: each step emits the current word, and a hash
of the word and step decides whether to advance. Two walks misaligned by an edit soon
resynchronize, so a small edit distance maps to a small Hamming distance. Each LSH key samples a
few output positions. Windows that share a key with either end of an item are verified exactly.

The benchmark is broadcast in blocks of bounded size, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from hangarcast.llm.arrays import (
    combine_hashes,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    mark_run_starts,
    expand_ranges,
)
from hangarcast.llm.characters import LETTERS_AND_DIGITS, WordBatch
from hangarcast.llm.tasks import apply_arrow_udf, settle, sanitize_text

# An item's prefix and suffix are embedded using the largest window size that fits. Long items are
# split into segments, since any match of the item contains an equally close match of one segment.
WINDOW_SIZES = (1, 2, 3, 5, 8, 11, 14, 18, 24, 32, 42, 54)
MAX_PIECE_WORDS = 64
POSITIONS_PER_KEY = 4
KEYS_PER_WALK = 4
MAX_WALKS = 256
RECALL_TRIALS = 400
WINDOWS_PER_CHUNK = 256
# Benchmark characters per broadcast. A larger benchmark needs multiple passes over the documents.
BLOCK_CHARACTERS = 4_000_000


class Match(NamedTuple):
    """An exact or approximate occurrence of a benchmark item in a text."""

    item_id: int | None
    start: int
    end: int
    edits: int
    item_words: int


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document span to a benchmark item.

    Words are case-insensitive runs of letters and digits. A match differs from its item by at most
    ``edit_rate`` insertions, deletions or substitutions per item word. Exact matches are always
    found; those at the edit limit, scattered or clustered, are found with probability ``recall``.
    Items shorter than ``min_words`` words are ignored, because they occur in clean text by chance.
    """

    edit_rate: float = 0.2
    recall: float = 0.98
    min_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5 and 0 < self.recall < 1 and self.min_words >= 1
        ):
            raise ValueError(f"{self} is out of range")

    def edits(self, num_words: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for an item of ``num_words`` words."""
        return np.floor(np.multiply(num_words, self.edit_rate) + 1e-9).astype(np.int64)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return one row per matching document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    ``start`` and ``end`` are the code point offsets of the best match (the first on a tie), and
    ``edits`` is its exact edit distance from the item, which has ``item_words`` words. Null and
    empty texts never match. Null ids are preserved. Duplicate documents are each reported, while
    items are deduplicated. Other columns are ignored.
    """
    match_dfs = [
        docs_df.select(
            "doc_id", inline(_search_block(docs_df.sparkSession, block_df, rule))
        )
        for block_df in _split_benchmark(benchmark_df, block_characters)
    ]
    return reduce(
        DataFrame.union, match_dfs if len(match_dfs) == 1 else map(settle, match_dfs)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop rows whose ``text`` is flagged by ``find_contamination``, leaving the rest unchanged."""
    for i, block_df in enumerate(_split_benchmark(benchmark_df, block_characters)):
        docs_df = settle(docs_df) if i else docs_df
        docs_df = docs_df.where(
            F.size(_search_block(docs_df.sparkSession, block_df, rule)) == 0
        )
    return docs_df


class CGKEmbedding:
    """A set of CGK random walks, each with several sets of sampled output positions."""

    def __init__(self, num_walks: int, seed: int):
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(
            0, 2**64, (2 * MAX_PIECE_WORDS, MAX_WALKS, 1), np.uint64
        )
        self.coins = multipliers[:, :num_walks] | 1
        # Stratify each key's positions across the output so it rarely samples the same word twice.
        # Keys skip one stratum in rotation, so edits clustered there leave some keys intact.
        num_strata = POSITIONS_PER_KEY + 1
        stratum = np.arange(POSITIONS_PER_KEY)[:, None, None]
        skipped_stratum = (
            np.arange(num_walks * KEYS_PER_WALK).reshape(num_walks, -1).T % num_strata
        )
        jitter = rng.random((POSITIONS_PER_KEY, KEYS_PER_WALK, MAX_WALKS))[
            ..., :num_walks
        ]
        self.places = (stratum + (stratum >= skipped_stratum) + jitter) / num_strata

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Compute one column of LSH keys for each row of word hashes."""
        walk_idx = np.arange(self.coins.shape[1])
        size = windows.shape[1]
        # Right-pad the windows with zeros. A walk reaches the padding after about two steps per word.
        windows = np.hstack([windows, np.zeros_like(windows)])
        cursors = np.tile(np.arange(len(windows)) * 2 * size, (len(walk_idx), 1))
        output = np.empty((2 * size, *cursors.shape), np.uint64)
        for step, current in enumerate(output):
            windows.take(cursors, out=current, mode="clip")
            cursors += (current * self.coins[step] >> 63).view(np.int64)
        sampled = output[(self.places * 1.75 * size).astype(int), walk_idx]
        table_ids = np.arange(KEYS_PER_WALK * len(walk_idx), dtype=np.uint64)[:, None]
        return combine_hashes(*sampled).reshape(len(table_ids), -1) + table_ids


@cache
def walks_needed(size: int, longest: int, rule: MatchRule) -> int:
    """Estimate the walks needed for the target recall by simulating segments at the edit limit.

    Recall must hold for the shortest and longest segment, with edits scattered or clustered at
    the start, the end, both ends or a random offset. The simulation checks one window at each end
    of a match, or only the first for scattered edits. A real search checks every window, so its
    recall is higher.
    """
    rng = np.random.default_rng([rule.seed, size])
    num_walks = 1
    for length in sorted({size, longest}):
        max_edits = rule.edits(length)
        positions = np.tile(np.arange(length), (RECALL_TRIALS, 1))
        trials = [
            _sample_boundary_windows(
                rng.permuted(positions, axis=1) < max_edits, size, rng
            )[:, :, :1]
        ]
        for shift in (
            0,
            max_edits,
            max_edits // 2,
            rng.integers(length, size=(RECALL_TRIALS, 1)),
        ):
            trials.append(
                _sample_boundary_windows(
                    (positions + shift) % length < max_edits, size, rng
                )
            )
        num_walks = max(
            num_walks,
            *(
                _estimate_required_walks(original, edited, rule)
                for original, edited in trials
            ),
        )
    return num_walks


def _sample_boundary_windows(
    edit_mask: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the first and last windows of random segments and of copies edited at ``edit_mask``."""
    segments, new_words, contexts = rng.integers(
        1, 2**64, (3, *edit_mask.shape), np.uint64
    )
    # Edit operations: 0 = deletion, 1 = substitution, 2 = insertion before the word.
    edit_ops = rng.integers(3, size=edit_mask.shape)
    emit_masks = np.dstack([edit_mask & (edit_ops > 0), ~edit_mask | (edit_ops == 2)])
    windows = []
    for segment, words, mask, context in zip(
        segments, np.dstack([new_words, segments]), emit_masks, contexts
    ):
        text = np.concatenate([context[:size], words[mask], context[-size:]])
        windows.append(
            [
                [segment[:size], segment[-size:]],
                [text[size:][:size], text[:-size][-size:]],
            ]
        )
    return np.array(windows).swapaxes(0, 1)


def _estimate_required_walks(
    original: np.ndarray, edited: np.ndarray, rule: MatchRule
) -> int:
    num_walks = 16
    first_hits = np.full(len(original), MAX_WALKS)
    while num_walks <= MAX_WALKS:
        embedding, missed = CGKEmbedding(num_walks, rule.seed), np.flatnonzero(
            first_hits == MAX_WALKS
        )
        for chunk in np.array_split(missed, min(num_walks // 16, len(missed))):
            original_keys, edited_keys = (
                embedding.keys(np.vstack(windows[chunk]))
                for windows in (original, edited)
            )
            hits = (
                (original_keys == edited_keys)
                .reshape(KEYS_PER_WALK, num_walks, len(chunk), -1)
                .any((0, 3))
            )
            first_hits[chunk] = np.where(hits.any(0), hits.argmax(0), MAX_WALKS)
        required_walks = int(np.quantile(first_hits, rule.recall, method="higher")) + 1
        if required_walks <= num_walks:
            return required_walks
        num_walks *= 2
    raise ValueError(f"{MAX_WALKS} walks do not reach the recall of {rule}")


class _WindowLSHTable:
    """An LSH table for the item segments that share a window size."""

    def __init__(
        self,
        size: int,
        word_hashes: np.ndarray,
        segments: pd.DataFrame,
        rule: MatchRule,
    ):
        starts, lengths = segments["start"].to_numpy(), segments["length"].to_numpy()
        self.size = size
        self.embedding = CGKEmbedding(
            walks_needed(size, int(lengths.max()), rule), rule.seed
        )
        # Q-gram count filter: an edit changes at most three trigrams, so every match preserves at
        # least `trigrams_kept` of them within `reach` words.
        self.trigrams_kept = int((lengths - 2 - 3 * rule.edits(lengths)).min())
        self.reach = int((lengths + rule.edits(lengths)).max())
        # After deletions, a match's last window can start up to this many words before the match.
        self.lead = max(size - int((lengths - rule.edits(lengths)).min()), 0)
        items = segments["item"].to_numpy(np.int32)
        exceeds_window = lengths > size
        starts = np.concatenate([starts, (starts + lengths - size)[exceeds_window]])
        window_chunks = (
            word_hashes[chunk[:, None] + np.arange(size)]
            for chunk in _chunk_window_starts(starts)
        )
        keys = np.hstack([self.embedding.keys(windows) for windows in window_chunks])
        order = np.argsort(keys, axis=None)
        keys = keys.ravel()[order]
        bucket_starts = np.flatnonzero(mark_run_starts(keys))
        self.keys = pd.Index(keys[bucket_starts])
        self.offsets = np.append(bucket_starts, len(keys))
        self.items = np.concatenate([items, items[exceeds_window]])[order % len(starts)]

    def candidates(
        self, words: WordBatch, trigram_cumsum: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the windows that share an LSH key with an item, packed as ``item << 32 | start``.

        ``trigram_cumsum`` counts the benchmark trigrams before each word. A window with too few of
        them nearby cannot start or end a match, so it is pruned before embedding.
        """
        trigram_counts = np.diff(trigram_cumsum[words.first_word])
        candidate_texts = np.flatnonzero(
            (trigram_counts >= self.trigrams_kept) & (np.diff(words.first_word) > 0)
        )
        text_starts, text_ends = (
            words.first_word[candidate_texts],
            words.first_word[candidate_texts + 1],
        )
        text_idx, window_starts = expand_ranges(
            text_starts - self.lead, text_ends - text_starts + self.lead
        )
        text_starts, text_ends = text_starts[text_idx], text_ends[text_idx]

        def has_enough_trigrams(start: np.ndarray) -> np.ndarray:
            start, end = start.clip(text_starts, text_ends), (start + self.reach).clip(
                text_starts, text_ends
            )
            return trigram_cumsum[end] - trigram_cumsum[start] >= self.trigrams_kept

        is_candidate = has_enough_trigrams(window_starts) | has_enough_trigrams(
            window_starts + self.size - self.reach
        )
        for chunk in _chunk_window_starts(np.flatnonzero(is_candidate)):
            positions = window_starts[chunk, None] + np.arange(self.size)
            windows = words.hashes.take(positions, mode="clip") * (
                positions < text_ends[chunk, None]
            )
            # A walk never advances past a zero, so left-pad the text with arbitrary word hashes.
            pad_offsets = text_starts[chunk, None] - positions
            windows[pad_offsets > 0] = mix64(
                pad_offsets[pad_offsets > 0].astype(np.uint64)
            )
            starts = np.maximum(window_starts[chunk], text_starts[chunk])
            keys = self.embedding.keys(windows)
            buckets = self.keys.get_indexer(keys.ravel())
            hits = np.flatnonzero(buckets >= 0)
            bucket_starts = self.offsets[buckets[hits]]
            bucket_ends = self.offsets[buckets[hits] + 1]
            hit_idx, entry_idx = expand_ranges(
                bucket_starts, bucket_ends - bucket_starts
            )
            items = self.items[entry_idx].astype(np.int64)
            yield pd.unique(items << 32 | starts[hits[hit_idx] % len(starts)])


class BenchmarkIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, item_ids: list[int | None], texts: list[str], rule: MatchRule):
        item_words = WordBatch(texts, LETTERS_AND_DIGITS)
        self.item_ids, self.rule = item_ids, rule
        self.words = item_words.hashes
        self.offsets = item_words.first_word
        self.trigrams = pd.Index(pd.unique(ngram_hashes(self.words, 3)))
        lengths = np.diff(self.offsets)
        num_segments = np.where(
            lengths >= rule.min_words, -(-lengths // MAX_PIECE_WORDS), 0
        )
        item_idx, segment_idx = expand_ranges(np.zeros_like(num_segments), num_segments)
        start, end = (
            lengths[item_idx] * i // num_segments[item_idx]
            for i in (segment_idx, segment_idx + 1)
        )
        segments = {
            "item": item_idx,
            "start": self.offsets[item_idx] + start,
            "length": end - start,
        }
        sizes = np.take(
            WINDOW_SIZES, np.searchsorted(WINDOW_SIZES, end - start, "right") - 1
        )
        self.tables = [
            _WindowLSHTable(int(size), self.words, group, rule)
            for size, group in pd.DataFrame(segments).groupby(sizes)
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return, for each text, the best match of every item it contains."""
        words = WordBatch(texts.to_pylist(), LETTERS_AND_DIGITS)
        best_matches: list[dict[int, Match]] = [{} for _ in range(len(texts))]
        for item_idx, text_idx, region_start, region_end in self._regions(words):
            pattern = self.words[
                self.offsets[item_idx] : self.offsets[item_idx + 1]
            ].tolist()
            region = words.hashes[region_start:region_end].tolist()
            edits, end = best_substring_match(pattern, region)
            previous = best_matches[text_idx].get(item_idx)
            if edits <= (
                previous.edits - 1 if previous else self.rule.edits(len(pattern))
            ):
                _, length = best_substring_match(pattern[::-1], region[:end][::-1])
                span = np.array(
                    [
                        words.starts[region_start + end - length],
                        words.ends[region_start + end - 1],
                    ]
                )
                span -= words.text_starts[text_idx]
                best_matches[text_idx][item_idx] = Match(
                    self.item_ids[item_idx], *span.tolist(), edits, len(pattern)
                )
        match_type = pa.struct([(name, pa.int64()) for name in Match._fields])
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(match_type)
        )

    def _regions(self, words: WordBatch) -> Iterator[tuple[int, int, int, int]]:
        """Return the item index, text index and word range of each candidate region to verify."""
        in_benchmark = self.trigrams.get_indexer(ngram_hashes(words.hashes, 3)) >= 0
        in_benchmark &= words.text_of[2:] == words.text_of[:-2]
        trigram_cumsum = lengths_to_offsets(np.pad(in_benchmark, (0, 2)))
        candidates = [
            c for table in self.tables for c in table.candidates(words, trigram_cumsum)
        ]
        item_idx, start = np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *candidates])), 2**32
        )
        text_idx = words.text_of[start]
        length = self.offsets[item_idx + 1] - self.offsets[item_idx]
        region_starts = np.maximum(
            start - length - self.rule.edits(length), words.first_word[text_idx]
        )
        region_ends = np.minimum(start + 2 * length, words.first_word[text_idx + 1])
        is_start = mark_run_starts(item_idx, text_idx)
        is_start[1:] |= region_starts[1:] > region_ends[:-1]
        columns = (
            item_idx[is_start],
            text_idx[is_start],
            region_starts[is_start],
            region_ends[np.roll(is_start, -1)],
        )
        return zip(*(column.tolist() for column in columns))


def best_substring_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Uses Myers' bit-parallel algorithm, which encodes each column of the distance matrix as two bit
    vectors: the positive (``vp``) and negative (``vn``) vertical deltas. ``hp`` and ``hn`` are the
    horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    pattern_masks: dict[int, int] = {}
    for i, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        eq = pattern_masks.get(word, 0) | vn
        d0 = ((eq & vp) + vp) ^ vp | eq
        hp, hn = vn | full_mask & ~(d0 | vp), vp & d0
        distance += (hp >> last_bit) - (hn >> last_bit)
        if distance < best[0]:
            best = (distance, end)
        vp = full_mask & (hn << 1 | ~(d0 | hp << 1))
        vn = full_mask & hp << 1 & d0
    return best


def _split_benchmark(benchmark_df: DataFrame, block_characters: int) -> list[DataFrame]:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    total_chars = items_df.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_characters)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items_df.where(block_id == i).distinct() for i in range(num_blocks)]


def _search_block(spark: SparkSession, block_df: DataFrame, rule: MatchRule) -> Column:
    items = block_df.toArrow().to_pydict()
    index = spark.sparkContext.broadcast(
        BenchmarkIndex(items["item_id"], items["text"], rule)
    )
    return_type = (
        f"array<struct<{', '.join(f'{name}: long' for name in Match._fields)}>>"
    )
    return apply_arrow_udf(
        spark,
        lambda texts: index.value.search(texts),
        return_type,
        sanitize_text("text"),
    )


def _chunk_window_starts(starts: np.ndarray) -> Iterator[np.ndarray]:
    return (
        starts[i : i + WINDOWS_PER_CHUNK]
        for i in range(0, len(starts), WINDOWS_PER_CHUNK)
    )
