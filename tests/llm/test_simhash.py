"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import components, queries, simhash
from hangarcast.runtime import create_literal_table
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text


def naive_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    bits = [
        f"{xxhash.xxh64(' '.join(s).encode(), 42).intdigest():064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * col.count("1") > len(bits)] for col in zip(*bits)), 2
    )


def naive_connected_components(nodes, edges):
    component = {node: {node} for node in nodes}
    for src, dst in edges:
        if component[src] is not component[dst]:
            component |= dict.fromkeys(
                merged := component[src] | component[dst], merged
            )
    return {node: min(members) for node, members in component.items()}


def naive_duplicate_groups(rows):
    hashes = {doc_id: naive_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    group_ids = naive_connected_components(hashes, edges)
    return [(doc_id, f"{hashes[doc_id]:016x}", group_ids[doc_id]) for doc_id, _ in rows]


def flip_random_bits(rng, value, max_flips):
    return value ^ sum(
        1 << bit for bit in rng.sample(range(64), rng.randint(0, max_flips))
    )


def test_corpus_duplicate_groups_match_brute_force(spark, corpus_dir, corpus):
    expected = naive_duplicate_groups(corpus.select("doc_id", "text").collect())
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


@settings(max_examples=40, deadline=None)
@given(
    st.integers(),
    st.lists(st.integers(1, 150), min_size=1, max_size=4),
    st.integers(0, 7),
)
def test_find_close_pairs_matches_brute_force_per_bucket(seed, bucket_sizes, radius):
    rng = Random(seed)
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    base_hash = rng.getrandbits(64)
    hashes = [flip_random_bits(rng, base_hash, radius + 1) for _ in bucket_ends]
    left, right = simhash.find_close_pairs(
        np.array(hashes, np.uint64), bucket_ends, radius
    )
    assert list(zip(left, right)) == [
        (i, j)
        for i, j in combinations(range(len(hashes)), 2)
        if j < bucket_ends[i] and (hashes[i] ^ hashes[j]).bit_count() <= radius
    ]


def test_splitting_skewed_buckets_preserves_components(spark):
    rng = Random(3)
    hashes = {flip_random_bits(rng, 0xF0F0F0F0F0F0F0F0, 4) for _ in range(600)}
    expected = [
        pair for pair in combinations(hashes, 2) if (pair[0] ^ pair[1]).bit_count() <= 2
    ]
    signed = [(value - (value >> 63 << 64),) for value in hashes]
    df = create_literal_table(spark, signed, "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.link_fingerprints(df, 2, 40).collect()
    ]
    assert naive_connected_components(hashes, edges) == naive_connected_components(
        hashes, expected
    )


def test_connected_components_on_path_and_star_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((1500, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    edges_df = create_literal_table(spark, edges, components.EDGE_SCHEMA).repartition(8)
    expected = naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.connected_components(edges_df)
    assert_same_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_rows(spark):
    long_text = generate_text(150_000, "long")
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "ONE",
        "É b",
        "é B",
        "a b c d",
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (4, "ONE")]
    actual = simhash.find_near_duplicates(
        documents(spark, [*rows, (None, "one"), (None, "alone")])
    )
    hex_rows = [
        (doc_id, f"{value % 2**64:016x}", group)
        for doc_id, value, group in actual.collect()
    ]
    null_id_rows = [
        (None, f"{naive_fingerprint(t):016x}", g)
        for t, g in [("one", 3), ("alone", None)]
    ]
    assert_same_rows(hex_rows, naive_duplicate_groups(rows) + null_id_rows)
    assert naive_duplicate_groups(rows)[9][2] == 8


def test_deduplication_keeps_one_row_per_group(spark):
    expected = [
        (1, None),
        (3, "a b c"),
        (None, "alone"),
        (5, "x y"),
        (5, "other words here"),
    ]
    docs = documents(
        spark, [(2, ""), (4, "A b  c"), (None, "a b c"), *expected, *expected]
    )
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, documents(spark, expected))


def test_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_out_of_range_radius(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.link_fingerprints(spark.range(1).toDF("fingerprint"), radius=20)
