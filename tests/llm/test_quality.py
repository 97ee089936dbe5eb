"""Test the quality classifier against held-out labels and a reference scoring formula."""

from dataclasses import replace
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from hangarcast.llm import quality, queries
from hangarcast.llm.samples import HASH_RANGE, bounded_sample, held_out
from tests.compare import assert_same_rows
from tests.llm.texts import documents, table, words

SMALL_CLASSIFIER_SETTINGS = quality.ClassifierSettings(
    bucket_bits=14, shard_documents=30, min_steps=1000
)
LABELS_SCHEMA = "doc_id long, quality int"


def text(seed, label):
    """Generate text of unique words in which only the word suffix indicates the label."""
    return " ".join(word + ("xq", "wy")[label] for word in words(12, seed))


@pytest.fixture(scope="module")
def examples(spark):
    docs = [
        *((n, text(n, n % 2)) for n in range(80)),
        (None, "x"),
        (80, None),
        (0, text(0, 0)),
    ]
    labels = [
        *((n, n % 2) for n in range(81)),
        (None, 1),
        (1, None),
        (1, 7),
        (0, 1),
        (999, 0),
    ]
    return documents(spark, docs), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit_quality(*examples, settings=SMALL_CLASSIFIER_SETTINGS)


def test_unseen_words_are_scored_by_subword_features(spark, model):
    docs = documents(spark, [(n, text(n, n % 2)) for n in range(100, 140)])
    scores = quality.score_quality(docs, model).collect()
    assert all(round(score) == doc_id % 2 for doc_id, score in scores)
    assert model.vectors.shape == (2**14, 3 * SMALL_CLASSIFIER_SETTINGS.dimensions)


def test_score_matches_softmax_of_projected_mean_embedding(spark, model):
    texts = [None, "", " \n", "a", "é 😀 é é", text(1, 0) + f" {text(1, 1)}" * 10_000]

    def naive_score(sample):
        buckets = np.concatenate(
            [
                b
                for _, b in quality.hashed_features(
                    [sample or ""], SMALL_CLASSIFIER_SETTINGS
                )
            ]
        )
        exp_logits = np.exp(model.vectors[buckets].mean(0, dtype=float) @ model.output)
        return exp_logits[1] / exp_logits.sum()

    actual = quality.score_quality(
        documents(spark, [(None, t) for t in texts]), model
    ).collect()
    assert [row.score for row in actual] == pytest.approx(
        list(map(naive_score, texts)), abs=1e-5
    )
    assert actual[0] == actual[1] == actual[2] and actual[-1].score > 0.5


def test_features_include_unigrams_bigrams_and_subword_ngrams():
    counts = [
        np.bincount(doc_indices)
        for doc_indices, _ in quality.hashed_features(
            ["abc  d", "ef"], SMALL_CLASSIFIER_SETTINGS
        )
    ]
    assert [count.tolist() for count in counts] == [
        [1, 1],
        [2, 1],
        [1],
        [6, 3],
        [4, 2],
        [2, 1],
    ]


def test_model_is_independent_of_partitioning(examples, model):
    retrained = quality.fit_quality(
        *(df.repartition(5) for df in examples), settings=SMALL_CLASSIFIER_SETTINGS
    )
    assert np.array_equal(retrained.vectors, model.vectors)


def test_training_sample_size_is_bounded(spark, examples):
    model = quality.fit_quality(
        *examples, settings=replace(SMALL_CLASSIFIER_SETTINGS, max_documents=30)
    )
    assert model.vectors.shape[1] == SMALL_CLASSIFIER_SETTINGS.dimensions
    df = spark.range(100_000)
    lowest_hash_df = df.orderBy(pmod(xxhash64("id"), lit(HASH_RANGE))).limit(50)
    assert_same_rows(bounded_sample(df, "id", 50), lowest_hash_df)


def test_scores_default_to_half_without_labels(spark, examples):
    model = quality.fit_quality(
        examples[0], table(spark, [], LABELS_SCHEMA), settings=SMALL_CLASSIFIER_SETTINGS
    )
    assert {
        row.score for row in quality.score_quality(examples[0], model).collect()
    } == {0.5}
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, corpus, tmp_path):
    labels = queries.read_table(spark, corpus_dir, "labels")
    flipped_label = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    rows = (
        queries.quality_scores(spark, str(tmp_path))
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == corpus.count() and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.quality is not None]
    assert fmean(row.predicted == row.quality for row in held_out_rows) >= 0.95
    assert fmean(row.predicted for row in held_out_rows if row.quality == 0) <= 0.25
