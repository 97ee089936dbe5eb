"""Test benchmark contamination detection against a naive edit distance implementation."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import contamination, queries
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text, table, words


def naive_edit_distances(pattern, text):
    """Return the pattern's minimum edit distance to a substring ending at each text position."""
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def apply_random_edits(rng, item, n_edits):
    edited = list(item)
    for pos in sorted(rng.sample(range(len(item)), n_edits), reverse=True):
        edited[pos : pos + 1] = rng.choice(
            [[], [f"new{pos}"], [f"new{pos}", edited[pos]]]
        )
    return edited


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_naive(pattern, text):
    row = naive_edit_distances(pattern, text)
    assert contamination.best_substring_match(pattern, text) == (
        min(row),
        row.index(min(row)),
    )


def test_fuzzy_matching_meets_recall_target_without_false_positives(spark):
    rng = Random(0)
    items = [words(length, length) for length in (5, 9, 14, 23, 40, 59, 64, 150)]
    rows, expected = [], set()
    for doc_id in range(480):
        item = items[doc_id % len(items)]
        n_edits = len(item) // 5 + (3 if doc_id >= 400 else 0)
        tokens = words(doc_id % 7, (doc_id, 1)) + apply_random_edits(rng, item, n_edits)
        tokens += words(doc_id % 5, (doc_id, 2))
        rows.append((doc_id, " ".join(tokens)))
        if (distance := min(naive_edit_distances(item, tokens))) <= len(item) // 5:
            expected.add((doc_id, doc_id % len(items), distance))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    matches_df = contamination.find_contamination(documents(spark, rows), benchmark_df)
    actual = set(map(tuple, matches_df.select("doc_id", "item_id", "edits").collect()))
    assert actual <= expected and len(actual) >= contamination.MatchRule().recall * len(
        expected
    )


@pytest.mark.parametrize("length", [10, 31, 32, 41, 53, 64])
@pytest.mark.parametrize("share_at_head", [1, 0.5, 0])
def test_meets_recall_target_with_edits_at_item_boundaries(length, share_at_head):
    rng = Random(length)
    rule = contamination.MatchRule()
    n_edits = length // 5
    head_end = int(n_edits * share_at_head)
    tail_start = length - (n_edits - head_end)
    items = [words(length, ("item", length, n)) for n in range(200)]
    texts = []
    for n, item in enumerate(items):
        edited = (
            apply_random_edits(rng, item[:head_end], head_end)
            + item[head_end:tail_start]
        )
        edited += apply_random_edits(rng, item[tail_start:], n_edits - head_end)
        texts.append(
            " ".join(words(n % 3 * 10, (n, 1)) + edited + words(n % 5, (n, 2)))
        )
    index = contamination.BenchmarkIndex(
        list(range(200)), list(map(" ".join, items)), rule
    )
    actual = index.search(pa.array(texts)).to_pylist()
    assert all(
        match["item_id"] == n for n, matches in enumerate(actual) for match in matches
    )
    assert sum(map(len, actual)) >= rule.recall * len(items)


def test_finds_benchmark_items_in_corpus(spark, corpus_dir, corpus):
    def normalize(rows):
        return [
            (key, " %s " % " ".join(re.findall(r"\w+", text.lower())))
            for key, text in rows
        ]

    docs = normalize(corpus.select("doc_id", "text").collect())
    items = normalize(queries.read_table(spark, corpus_dir, "benchmark").collect())
    expected = [
        (doc_id, item_id)
        for doc_id, doc in docs
        for item_id, item in items
        if item in doc
    ]
    matches_df = queries.benchmark_copies(spark, corpus_dir).select("doc_id", "item_id")
    assert_same_rows(matches_df, expected)
    assert expected


@pytest.mark.parametrize("block_characters", [contamination.BLOCK_CHARACTERS, 60])
def test_handles_edge_cases(spark, block_characters):
    item = "Wie groß ist der Mond?"
    null_id_item = "one two three four five six"
    filler = generate_text(100_000, 1)
    items_df = benchmark(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "ist")],
    )
    clean = [
        (1, None),
        (2, ""),
        (3, "Wie groß"),
        (4, "ist der Mond"),
        (None, "nothing"),
    ]
    repeated = "😀 WIE, groß\nist der mond! Wie groß ist der Mond"
    docs_df = documents(
        spark,
        [*clean, (5, repeated), (5, repeated), (None, f"{filler} {null_id_item}")],
    )
    matches_df = contamination.find_contamination(
        docs_df, items_df, block_characters=block_characters
    )
    trailing_match = (
        None,
        None,
        len(filler) + 1,
        len(filler) + 1 + len(null_id_item),
        0,
        6,
    )
    assert_same_rows(
        matches_df, [(5, 1, 2, 24, 0, 5), (5, 1, 2, 24, 0, 5), trailing_match]
    )
    clean_df = contamination.drop_contaminated(
        docs_df, items_df, block_characters=block_characters
    )
    assert_same_rows(clean_df, documents(spark, clean))


def test_handles_empty_input(spark):
    rows = [(1, generate_text(20, 1))]
    for docs, items in ([], rows), (rows, []):
        df = contamination.find_contamination(
            documents(spark, docs), benchmark(spark, items)
        )
        assert df.collect() == []
