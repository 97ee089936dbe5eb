"""Test top-k search against brute-force pairwise scoring."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import queries, queries_sql, top_k
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.texts import table


def search(spark, rows, k, **options):
    embeddings = table(spark, rows, "vec_id long, embedding array<double>")
    vectors = embeddings.withColumn("vector", top_k.quantize("embedding"))
    return top_k.top_k(vectors, vectors, k, **options)


def naive_top_k(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    for query_id, query in vectors.items():
        scores = [
            (-sum(a * b for a, b in zip(query, v)), key) for key, v in vectors.items()
        ]
        nearest = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(nearest, 1)
        )


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    actual = queries.nearest_embeddings(spark, corpus_dir)
    assert_matches_sql(actual, corpus_dir, queries_sql.NEAREST_EMBEDDINGS)


@settings(max_examples=150, deadline=None)
@given(st.integers(0), st.integers(1, 200), st.integers(1, 6), st.integers(1, 300))
def test_early_termination_returns_exact_top_k(seed, num_rows, dimensions, max_abs):
    rng = np.random.default_rng(seed)
    k = min(num_rows, 4)
    vectors, query_vecs = (
        rng.integers(-max_abs, max_abs, (n, dimensions)) for n in (num_rows, 9)
    )
    indices, scores, _ = top_k.SortedLists(vectors.astype(float)).search(
        query_vecs.astype(float), k
    )
    exact_scores = query_vecs @ vectors.T
    assert np.array_equal(
        indices, np.sort(np.argsort(-exact_scores, kind="stable")[:, :k])
    )
    assert np.array_equal(scores, np.take_along_axis(exact_scores, indices, 1))


def test_dominant_vector_terminates_search_early_with_exact_score():
    vectors = np.random.default_rng(0).integers(0, 10, (1600, 3)).astype(float)
    vectors[7] = [100, 100, 1]
    indices, scores, depths = top_k.SortedLists(vectors).search(np.ones((1, 3)), 1)
    assert (indices.item(), scores.item(), depths.item()) == (7, 201, 100)


def test_handles_ties_across_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n - 50, rng.normal(size=4).tolist() if n % 3 else [0.5] * 4)
        for n in range(100)
    ]
    assert_same_rows(search(spark, rows, 5, block_rows=40), naive_top_k(rows, 5))


def test_edge_case_rows(spark):
    valid = [
        (1, [0.5, -0.001]),
        (2, []),
        (3, [1.0]),
        (4, [8e6, 8e6 + 1]),
        (5, [8e6 - 1, -3.0]),
    ]
    invalid = [None, [None, 1.0], [math.nan], [math.inf, 0.0], [1e300]]
    rows = [*valid, valid[0], (3, [2.0]), (None, [1.0]), *enumerate(invalid, 10)]
    assert_same_rows(search(spark, rows, 9), naive_top_k(valid, 9))


def test_no_candidates(spark):
    assert (
        search(spark, [], 5).collect() == search(spark, [(1, [1.0])], 5).collect() == []
    )
