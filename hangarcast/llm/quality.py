"""A document classifier using averaged embeddings of hashed words and character n-grams.

Each document is represented by the mean embedding of its words, word bigrams and within-word
character n-grams, and a softmax layer predicts the label. Shards of a bounded sample are trained
in parallel with stochastic gradient descent. Their embeddings are then concatenated into one
wider model whose logits are the mean of the per-shard logits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from hangarcast.llm.arrays import GOLDEN_GAMMA, ngram_hashes, softmax
from hangarcast.llm.characters import NON_SPACE, WordBatch
from hangarcast.llm.samples import bounded_sample
from hangarcast.llm.tasks import (
    Columns,
    apply_arrow_udf,
    map_batches,
    settle,
    split_by_size,
    sanitize_text,
)

# Reserved hashes for the end-of-text feature, which signals short texts, and repeated-word bigrams.
_END_OF_TEXT, _REPEATED_WORD = 1, 2


@dataclass(frozen=True)
class ClassifierSettings:
    """Model and training hyperparameters. Training uses at most ``max_documents`` documents.

    Each shard is trained for ``epochs`` epochs, or more if needed to reach ``min_steps`` steps.
    """

    bucket_bits: int = 18
    dimensions: int = 4
    gram_lengths: tuple[int, ...] = (2, 3, 4)
    max_documents: int = 12_000
    shard_documents: int = 3_000
    epochs: int = 5
    min_steps: int = 5_000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: an embedding per hash bucket and an output layer column per label."""

    vectors: np.ndarray
    output: np.ndarray
    settings: ClassifierSettings


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a classifier to predict the 0/1 ``label_column`` of ``labels`` from document ``text``.

    The inputs are joined on ``doc_id``. Other label values, null ids and unmatched labels are
    ignored. An id with conflicting labels gets 0, and one with multiple texts uses the text that
    sorts first. With no training data, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(col(label_column).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_column).cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = settle(
        bounded_sample(valid_labels, "doc_id", settings.max_documents)
    )
    n_shards = math.ceil(sampled_labels.count() / settings.shard_documents) or 1
    training_df = (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(n_shards, F.hash("doc_id"))
        .sortWithinPartitions("doc_id")
    )
    schema = "first_id long, vectors binary, output binary"
    shard_models = sorted(
        map_batches(
            training_df, lambda batches: _train_shard(batches, settings), schema
        ).collect()
    )
    n_buckets = 1 << settings.bucket_bits
    dimensions = settings.dimensions
    vectors = [
        np.frombuffer(shard.vectors, np.float32).reshape(-1, dimensions)
        for shard in shard_models
    ]
    outputs = [
        np.frombuffer(shard.output, np.float32).reshape(dimensions, 2)
        for shard in shard_models
    ]
    if not shard_models:
        return QualityModel(
            np.zeros((n_buckets, dimensions)), np.zeros((dimensions, 2)), settings
        )
    return QualityModel(
        np.hstack(vectors), np.vstack(outputs) / len(shard_models), settings
    )


def quality_score_column(
    spark: SparkSession, text: Column | str, model: QualityModel
) -> Column:
    """Return the probability of label 1 for the full text.

    Null, empty and blank texts all get the same score.
    """
    # Averaging commutes with the output layer, so only one margin per bucket is broadcast.
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    broadcast_margins = spark.sparkContext.broadcast(margins)
    settings = model.settings

    def score_batch(texts: pa.Array) -> pa.Array:
        sums, counts = np.zeros((2, len(texts)))
        for text_indices, buckets in hashed_features(texts.to_pylist(), settings):
            sums += np.bincount(
                text_indices, broadcast_margins.value.take(buckets), len(texts)
            )
            counts += np.bincount(text_indices, minlength=len(texts))
        return pa.array(
            softmax(np.array([np.zeros_like(sums), sums / counts]), axis=0)[1]
        )

    return apply_arrow_udf(spark, score_batch, "double", sanitize_text(text))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the ``score`` of ``text``, keeping duplicate rows and null ids."""
    return docs.select(
        "doc_id", quality_score_column(docs.sparkSession, "text", model).alias("score")
    )


def hashed_features(
    texts: Sequence[str], settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash bucket of every feature occurrence, grouped by feature type."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * GOLDEN_GAMMA >> 64 - settings.bucket_bits).view(np.int64)

    words = WordBatch(texts, NON_SPACE, fold_case=False)
    yield np.arange(len(texts)), to_buckets(
        np.full(len(texts), _END_OF_TEXT, np.uint64)
    )
    yield words.text_of, to_buckets(words.hashes)
    bigrams = ngram_hashes(words.hashes, 2)
    in_same_text = words.text_of[1:] == words.text_of[:-1]
    bigrams[words.hashes[1:] == words.hashes[:-1]] = _REPEATED_WORD
    yield words.text_of[1:][in_same_text], to_buckets(bigrams[in_same_text])

    # An n-gram may start or end on a word separator. A text's leading separator belongs to it.
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.text_starts))
    in_word, ngrams = words.symbols != 0, words.symbols + np.uint64(GOLDEN_GAMMA)
    for length in range(2, max(settings.gram_lengths, default=0) + 1):
        ngrams = ngrams[:-1] * GOLDEN_GAMMA + words.symbols[length - 1 :]
        interior_masks = [
            in_word[offset : offset + len(ngrams)] for offset in range(1, length - 1)
        ]
        is_valid = (
            np.logical_and.reduce(interior_masks)
            if interior_masks
            else in_word[:-1] | in_word[1:]
        )
        if length in settings.gram_lengths:
            positions = np.flatnonzero(is_valid)
            yield text_indices.take(positions), to_buckets(ngrams.take(positions))


def _train_shard(
    batches: Iterator[pa.RecordBatch], settings: ClassifierSettings
) -> Iterator[Columns]:
    ids, labels, bags = [], [], []
    for batch in batches:
        ids += batch["doc_id"].to_pylist()
        labels += batch["label"].to_pylist()
        for chunk in split_by_size(batch["text"]):
            bags += _build_feature_bags(batch["text"][chunk].to_pylist(), settings)
    if not bags:
        return
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(size=(settings.dimensions, 2)).astype(np.float32)
    output /= np.linalg.norm(output[:, 1] - output[:, 0])
    epochs = max(settings.epochs, math.ceil(settings.min_steps / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, frequencies = bags[example_index]
        embeddings = vectors.take(buckets, 0)
        mean_embedding = frequencies @ embeddings
        error = softmax(mean_embedding @ output)
        error[labels[example_index]] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Scale the update so the mean embedding moves a full step regardless of document length.
        vectors[buckets] = embeddings - np.outer(
            frequencies / (frequencies @ frequencies), output @ error
        )
        output -= np.outer(mean_embedding, error)
    yield {
        "first_id": ids[:1],
        "vectors": [vectors.tobytes()],
        "output": [output.tobytes()],
    }


def _build_feature_bags(
    texts: Sequence[str], settings: ClassifierSettings
) -> list[tuple[np.ndarray, ...]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bits = settings.bucket_bits
    keys = [
        text_indices << bits | buckets
        for text_indices, buckets in hashed_features(texts, settings)
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, buckets = np.divmod(keys, 1 << bits)
    frequencies = counts / np.bincount(text_indices, counts)[text_indices]
    boundaries = np.searchsorted(text_indices, np.arange(1, len(texts)))
    splits = np.split(buckets.astype(np.int32), boundaries), np.split(
        frequencies.astype(np.float32), boundaries
    )
    return list(zip(*splits))
