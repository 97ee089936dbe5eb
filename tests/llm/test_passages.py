"""Test repeated passage detection against brute-force enumeration of all subsequences."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm import passages, queries
from hangarcast.llm.passages import PassageRule, find_repeated_passages
from tests.compare import assert_same_rows
from tests.llm.texts import documents, generate_text, words


def assert_passages_complete_and_accurate(rows, matches, rule=PassageRule()):
    """Assert that the matches cover every exact duplicate and report correct Jaccard similarity."""
    texts = {doc_id: text.encode() for doc_id, text in sorted(rows)}
    first_seen = {}
    for doc_id, text in texts.items():
        spans = [(row.start, row.end) for row in matches if row.doc_id == doc_id]
        token_matches = list(re.finditer(rb"\S+", text))
        tokens = [match[0].decode().lower() for match in token_matches]
        for i in range(len(tokens) - rule.min_words + 1):
            if (
                first_seen.setdefault(" ".join(tokens[i : i + rule.min_words]), doc_id)
                < doc_id
            ):
                start, end = (
                    token_matches[i].start(),
                    token_matches[i + rule.min_words - 1].end(),
                )
                assert any(low <= start and end <= high for low, high in spans), (
                    doc_id,
                    i,
                )

    def get_shingles(passage):
        tokens = passage.decode().lower().split()
        return set(zip(*(tokens[i:] for i in range(rule.shingle_words))))

    for doc_id, source_id, start, end, low, high, n_words, similarity in matches:
        a = get_shingles(texts[doc_id][start:end])
        b = get_shingles(texts[source_id][low:high])
        assert source_id < doc_id and n_words == len(texts[doc_id][start:end].split())
        assert similarity == pytest.approx(len(a & b) / len(a | b))
        assert similarity >= rule.similarity and n_words >= rule.min_words


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 12), max_size=60), st.integers(1, 8))
def test_every_subsequence_is_covered_by_its_min_hash_window(values, width):
    hashes = np.array(values, np.uint64) << 32
    nodes = passages.cartesian_nodes(
        hashes, np.array([[0, len(values)]]), width
    ).T.tolist()
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            min_positions = [
                pos for low, pos, high in nodes if low <= start <= pos < end <= high
            ]
            assert [values[pos] for pos in min_positions] == [min(values[start:end])]


def test_finds_all_exact_duplicates_in_corpus(spark, corpus_dir, corpus):
    matches = queries.repeated_passages(spark, corpus_dir).collect()
    assert_passages_complete_and_accurate(
        corpus.select("doc_id", "text").collect(), matches
    )
    assert any(row.similarity < 1 for row in matches)


@pytest.mark.parametrize("hashes", [1, 8])
def test_finds_all_exact_duplicates_in_boilerplate_text(spark, hashes):
    rng = Random(hashes)
    rule = PassageRule(12, 3, hashes=hashes, votes=(hashes + 1) // 2)
    phrases = [
        *(generate_text(rng.randint(1, 9), seed) for seed in range(7)),
        "ja ja ja ja ja ja é",
    ]
    rows = [
        (n, " ".join(rng.choices(phrases, k=rng.randint(0, 25)))) for n in range(80)
    ]
    matches = find_repeated_passages(documents(spark, rows), rule).collect()
    assert_passages_complete_and_accurate(rows, matches, rule)
    assert_same_rows(
        find_repeated_passages(documents(spark, rows[::-1]).coalesce(1), rule), matches
    )


def test_finds_near_duplicates_and_links_common_passage_to_first_occurrence(spark):
    rows, common = [], generate_text(50, "common")
    for n in range(100):
        edited = words(70, n)
        edited[10 + n % 50 : 11 + n % 50] = [["changed"], [], ["two", "words"]][n % 3]
        rows.append(
            (
                n,
                f"{generate_text(30, (n, 1))} {generate_text(70, n)} {generate_text(30, (n, 2))}",
            )
        )
        rows.append(
            (
                1000 + n,
                f"{generate_text(n, (n, 3))} {' '.join(edited)} {generate_text(30, (n, 4))}",
            )
        )
        rows.append(
            (
                2000 + n,
                f"{generate_text(n, (n, 5))} {common} {generate_text(n, (n, 6))}",
            )
        )
        rows.append((3000 + n, f"before{n} {generate_text(49, 'too short')} after{n}"))
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    pairs = sorted((row.doc_id, row.source_id) for row in matches)
    assert {(n, 2000) for n in range(2001, 2100)} <= set(pairs)
    assert len(pairs) < 220 and max(pairs) < (3000,)
    assert len({(1000 + n, n) for n in range(100)} & set(pairs)) >= 97


def replace_words_at(passage, *positions):
    return [
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def test_finds_near_duplicate_when_earlier_documents_contain_its_phrases(spark):
    rows = []
    for n in range(100):
        passage = words(70, n)
        for pos in range(0, 66, 4):
            phrase = " ".join(passage[pos : pos + 8])
            rows.append(
                (
                    100 * n + pos,
                    f"{generate_text(45, (n, pos, 1))} {phrase} {generate_text(45, (n, pos, 2))}",
                )
            )
        rows.append((10_000 + n, " ".join(passage)))
        rows.append((20_000 + n, " ".join(replace_words_at(passage, 25 + n % 20))))
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    pairs = {(row.doc_id, row.source_id) for row in matches}
    assert len(pairs) >= 95 and pairs <= {(20_000 + n, 10_000 + n) for n in range(100)}


def test_finds_near_duplicate_that_has_diverged_from_first_version(spark):
    rows = []
    for n in range(100):
        original = words(80, n)
        revised = replace_words_at(original, 8, 24, 56, 72)
        versions = (original, revised, replace_words_at(revised, 40))
        rows += [
            (1000 * i + n, " ".join(version)) for i, version in enumerate(versions)
        ]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    pairs = {(row.doc_id, row.source_id) for row in matches}
    assert len(pairs) >= 95 and pairs <= {(2000 + n, 1000 + n) for n in range(100)}


def test_finds_passage_spanning_largest_gap_in_candidate(spark):
    rows = [(n, generate_text(64, n)) for n in range(20)]
    rows += [
        (100 + n, " ".join(replace_words_at(words(64, n), 7, 37))) for n in range(20)
    ]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    lengths = {(row.doc_id, row.source_id, row.n_words) for row in matches}
    # One pair has only three matching min-hashes, so it never becomes a candidate.
    assert len(lengths) >= 19 and lengths <= {(100 + n, n, 56) for n in range(20)}


def naive_passages(doc, source, rule):
    """Return maximal spans of `doc` similar to a span of `source` containing both end shingles."""
    endpoints = [pos for pos, shingle in enumerate(doc) if shingle in source]
    windows = [
        set(source[low:high]) for low, high in combinations(range(len(source) + 1), 2)
    ]
    maximal_spans = [(-1, -1)]
    for first in endpoints:
        min_last = max(maximal_spans[-1][1] + 1, first + rule.min_shingles - 1)
        for last in (pos for pos in reversed(endpoints) if pos >= min_last):
            shingles = set(doc[first : last + 1])
            candidates = (
                window for window in windows if {doc[first], doc[last]} <= window
            )
            if any(
                len(shingles & c) / len(shingles | c) >= rule.similarity
                for c in candidates
            ):
                maximal_spans.append((first, last))
                break
    return maximal_spans[1:]


def stretches(doc, source, rule):
    spans = passages._find_similar_spans(
        np.array(doc, np.uint64), np.array(source, np.uint64), rule
    )
    return [span[:2] for span in spans]


def test_finds_all_maximal_spans_in_candidate_with_multiple_edits():
    rng = Random(0)
    rule = PassageRule(12, 3)
    source = list(range(32))
    for _ in range(100):
        doc = list(source)
        for pos in sorted(rng.sample(source, rng.randint(2, 8)), reverse=True):
            doc[pos : pos + rng.randint(0, 2)] = rng.sample(
                range(50, 90), rng.randint(0, 3)
            )
        assert stretches(doc, source, rule) == naive_passages(doc, source, rule)


def test_finds_passage_with_reordered_phrases():
    rule, source = PassageRule(12, 3), list(range(40))
    moved = [*range(6), 39, *range(6, 12)]
    swapped = [*range(6, 12), *range(6), *range(50, 60), 39]
    for doc in moved, swapped:
        assert stretches(doc, source, rule) == naive_passages(doc, source, rule) != []


def test_finds_near_duplicate_when_earlier_documents_contain_its_halves(spark):
    rows = []
    for n in range(20):
        passage = words(70, n)
        for pos in range(0, 36, 5):
            half = " ".join(passage[pos : pos + 35])
            rows.append((100 * n + pos, f"{half} {generate_text(16, (n, pos))}"))
        rows.append((10_000 + n, " ".join(passage)))
        rows.append((20_000 + n, " ".join(replace_words_at(passage, 25 + n))))
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    lengths = sorted((row.doc_id, row.source_id, row.n_words) for row in matches)
    assert lengths == [(20_000 + n, 10_000 + n, 70) for n in range(20)]


@pytest.mark.parametrize("block_bytes", [3_000, 250_000])
def test_finds_all_matches_between_distinct_versions(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(passages, "BLOCK_BYTES", block_bytes, raising=False)
    rng = Random(0)
    versions = [words(150, "original")]
    for n in range(60):
        version = list(rng.choice(versions[:12]))
        for pos in rng.sample(range(130), 2):
            repeated = version[pos - 7 : pos + 1]
            new = [f"new{n}"]
            version[pos : pos + 1] = rng.choice([new, new * 2, new + repeated])
        versions.append(version[40:] + version[:40] if n % 10 == 9 else version)
    rows = [(n, " ".join(version)) for n, version in enumerate(versions)]
    rows += [(100 + n, rows[5][1]) for n in range(10)]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)

    vocab = {}
    shingles = [
        [
            vocab.setdefault(ngram, len(vocab))
            for ngram in zip(*(version[i:] for i in range(5)))
        ]
        for version in versions
    ]
    reported, expected = defaultdict(list), []
    for doc_id, source_id, start, end, *_ in matches:
        reported[doc_id, source_id].append(
            dict(rows)[doc_id].encode()[start:end].decode()
        )
    for earlier, later in combinations(range(len(versions)), 2):
        doc = np.array(shingles[later])
        source = np.array(shingles[earlier])
        for first, last, low, high, _ in passages._find_similar_spans(
            doc, source, PassageRule()
        ):
            # A passage must start and end with shingles that also occur in its source.
            shared = first + np.flatnonzero(
                np.isin(doc[first : last + 1], source[low : high + 1])
            )
            if (
                text := " ".join(versions[later][shared[0] : shared[-1] + 5])
            ) not in rows[earlier][1]:
                expected.append((later, earlier, text))
    assert len(expected) > 1500
    for later, earlier, text in expected:
        assert any(text in passage for passage in reported[later, earlier]), (
            later,
            earlier,
        )
    duplicates = {
        (row.doc_id, row.source_id, row.n_words) for row in matches if row.doc_id >= 100
    }
    assert duplicates == {(100 + n, 5, len(versions[5])) for n in range(10)}


def test_periodic_text_yields_one_match_regardless_of_length(spark):
    rows = [(n, "tick tock " * (30 + n)) for n in range(20)]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert_passages_complete_and_accurate(rows, matches)
    lengths = sorted((row.doc_id, row.source_id, row.n_words) for row in matches)
    assert lengths == [(n, 0, 60 + 2 * n) for n in range(1, 20)]


def test_comparison_count_does_not_grow_with_periodic_text_length(monkeypatch):
    calls, jaccard = [], passages._jaccard
    monkeypatch.setattr(
        passages, "_jaccard", lambda *args: calls.append(1) or jaccard(*args)
    )
    source = [0, 1, 2, 3, 4] * 5 + [6, 7, 8, 9, 5, 6, 7, 8, 9] + [0, 1, 2, 3, 4] * 5
    counts = []
    for n_repeats in 30, 120:
        calls.clear()
        assert (
            stretches(
                [0, 1, 2, 3, 4, 5] * n_repeats, source, PassageRule(similarity=0.9)
            )
            == []
        )
        counts.append(len(calls))
    assert counts[1] <= counts[0] < 10


def test_long_texts_sharing_only_a_phrase_are_assigned_to_separate_tiles(
    spark, monkeypatch
):
    rows, tile_dfs, tiles = [], [], passages._tiles
    monkeypatch.setattr(
        passages, "_tiles", lambda df: tile_dfs.append(tiles(df)) or tile_dfs[0]
    )
    for n in range(10):
        tokens = [
            *words(100, (n, 1)),
            *words(6, ("phrase", n // 2)),
            *words(100, (n, 2)),
        ]
        tokens += [*words(6, ("saying", (n + 1) // 2)), *words(100, (n, 3))]
        rows += [
            (n, " ".join(tokens)),
            (100 + n, " ".join(replace_words_at(tokens, 150))),
        ]
        # Make the prefix each text's most duplicated span, so that each text gets its own block.
        rows += [
            (offset + n, " ".join(tokens[: 60 + offset // 100]))
            for offset in (200, 300, 400)
        ]
    assert_passages_complete_and_accurate(
        rows, find_repeated_passages(documents(spark, rows)).collect()
    )
    tile_groups = {(row.tile, row.doc_id % 100) for row in tile_dfs[0].collect()}
    assert len(tile_groups) == len(dict(tile_groups)) >= 10


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 5), min_size=6, max_size=25), min_size=1),
    st.randoms(),
)
def test_passage_shingle_weights_sum_to_at_least_one(texts, rng):
    rule = PassageRule(6, 2)
    shingles = passages._Shingles([" ".join(map(str, text)) for text in texts], rule)
    levels = rng.choices([0, 1, 2], [1, 5, 3], k=len(shingles.kind))
    weights = passages._shingle_weights(
        shingles, np.array(levels)[shingles.kind] == 2, rule
    )
    for low, high in zip(shingles.offsets, shingles.offsets[1:]):
        for start, end in combinations(range(low, high + 1), 2):
            span_weights = {
                shingles.kind[pos]: weights[pos] for pos in range(start, end)
            }
            rarest = [
                weight
                for shingle, weight in span_weights.items()
                if levels[shingle] == 1
            ]
            similarity = sum(levels[shingle] > 0 for shingle in span_weights) / len(
                span_weights
            )
            if (
                rarest
                and end - start >= rule.min_shingles
                and similarity >= rule.similarity
            ):
                assert sum(rarest) >= 1 - 1e-9


def naive_classes(doc_ids, matches):
    """Yield each document's cluster, covered bytes and maximal passages from pairwise matches."""
    clusters = {doc_id: {doc_id} for doc_id in doc_ids}
    doc_matches = defaultdict(dict)
    for doc_id, source_id, start, end, *rest in sorted(matches, reverse=True):
        doc_matches[doc_id][start, end] = (start, end, source_id, *rest)
        merged = clusters[doc_id] | clusters[source_id]
        clusters.update(dict.fromkeys(merged, merged))
    for doc_id in sorted(clusters):
        spans = sorted(doc_matches[doc_id])
        maximal = [
            (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
        ]
        n_bytes = len({pos for span in spans for pos in range(*span)})
        yield doc_id, min(clusters[doc_id]), n_bytes, [
            doc_matches[doc_id][s] for s in maximal
        ]


def test_clustering_preserves_matches_and_passages_in_one_row_per_document(
    spark, monkeypatch
):
    rng = Random(0)
    versions = [words(120, seed) for seed in range(3)]
    for n in range(120):
        version = list(rng.choice(versions[:12]))
        for pos in rng.sample(range(120), 3):
            version[pos] = f"new{n}"
        versions.append(version)
    rng.shuffle(versions)
    rows = [(n, " ".join(version)) for n, version in enumerate(versions)]
    rows += [(200, rows[7][1]), (201, None), (201, None), (-1, ""), (None, rows[0][1])]
    matches = find_repeated_passages(documents(spark, rows)).collect()
    assert len(matches) > 5 * len(rows)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(passages, "BUCKET_ROWS", 100)
    clusters = sorted(passages.cluster_by_passages(documents(spark, rows)).collect())
    assert clusters == list(naive_classes(dict(rows).keys() - {None}, matches))


def test_corpus_clusters_are_consistent_with_pairwise_matches(
    spark, corpus_dir, corpus
):
    matches = queries.repeated_passages(spark, corpus_dir).collect()
    clusters = sorted(queries.repeated_passage_classes(spark, corpus_dir).collect())
    assert clusters == list(
        naive_classes([row.doc_id for row in corpus.collect()], matches)
    )


def test_clustering_handles_empty_input(spark):
    assert passages.cluster_by_passages(documents(spark, [])).collect() == []


def test_passage_removal_handles_edge_cases(spark):
    shared = generate_text(60, "shared")
    long_text = generate_text(100_000, "long")
    unchanged = [
        (None, shared),
        (1, None),
        (2, ""),
        (3, f"{shared} {shared}"),
        (4, long_text),
    ]
    unchanged += [(5, "la " * 20_000), (1, None)]
    changed = [(6, f"é {shared.upper()} ü {generate_text(55, 'long')} ö")] * 2
    changed += [(7, long_text), (8, "la " * 70)]
    docs_df = documents(spark, unchanged + changed)
    deduplicated_df = passages.remove_passages(docs_df, find_repeated_passages(docs_df))
    expected = [*unchanged, (6, "é  ü  ö"), (6, "é  ü  ö"), (7, ""), (8, " ")]
    assert_same_rows(deduplicated_df, documents(spark, expected))


def test_handles_empty_input(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
