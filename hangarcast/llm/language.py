"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its known n-grams at the highest order with a match. Spark counts words
and n-grams over all labelled text. Frequent features are broadcast to the executors, and rare
words are joined only to the texts whose predicted language or score they could change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    countDistinct,
    crc32,
    element_at,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sqrt,
    struct,
    substring,
    unhex,
    when,
    zip_with,
)

from hangarcast.llm.arrays import lengths_to_offsets, expand_ranges
from hangarcast.llm.characters import LETTERS, WordBatch
from hangarcast.llm.tasks import apply_arrow_udf, settle, split_by_size, sanitize_text
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.runtime import release

UNDETERMINED = "und"
MAX_ORDER = 5
MIN_SHARE = 1e-5
MIN_SCORE = 0.5
# Sentinel n-gram order for whole words, which are stored alongside the n-grams.
WORD = 0
# Smoothing: a feature unseen in a language is this many times rarer than the rarest one retained.
UNSEEN_FACTOR = 10
MAX_MODEL_CELLS = 50_000_000
# Gains are quantized to multiples of this value so that their sum is independent of row order.
GAIN_UNIT = 2.0**-24
# Maximum number of passes for the rare-word join. Each frees its shuffle disk space for the next.
JOIN_PASSES = 4
# Odds this small have no effect when added to 1 in double precision, with a margin for rounding.
VANISHING_ODDS = 2.0**-56

_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """Log-frequency matrix with one row per hashed word or n-gram and one column per language.

    ``rare_words`` holds the remaining training words: the hashed ``word``, the ``gains`` of its log
    frequencies over its n-gram scores, and the ``gap`` between its max and min log frequency.
    """

    languages: list[str]
    features: pd.Index
    log_shares: np.ndarray
    max_order: int
    rare_words: DataFrame | None = None

    def tally(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's score totals from the frequent features, plus its unknown words.

        ``gram_gaps`` sums, over the unknown words, the range of n-gram scores across languages.
        """
        strings = texts.to_pylist()
        words = WordBatch(strings, LETTERS)
        scores = self._word_scores(words)
        totals = _sum_by_group(words.text_of, scores, len(strings)).astype(float)
        is_unknown = self.features.get_indexer(words.hashes + WORD) < 0
        gaps = np.bincount(
            words.text_of[is_unknown], np.ptp(scores[is_unknown], axis=1), len(strings)
        )
        columns = {
            "lettered": pa.array(
                [bool(_LETTER.search(text)) for text in strings], pa.bool_()
            ),
            "n_words": pa.array(np.diff(words.first_word), pa.int64()),
            "totals": _to_list_array(
                np.arange(len(strings) + 1) * len(self.languages), totals.ravel()
            ),
            "unknown": _to_list_array(
                lengths_to_offsets(is_unknown)[words.first_word],
                words.hashes[is_unknown].view(np.int64),
            ),
            "gram_gaps": pa.array(gaps, pa.float64()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _word_scores(self, words: WordBatch) -> np.ndarray:
        word_codes, unique_hashes = pd.factorize(words.hashes)
        occurrence_idx = np.empty(len(unique_hashes), np.int64)
        occurrence_idx[word_codes] = np.arange(len(words))
        starts = words.starts[occurrence_idx] - 1
        ends = words.ends[occurrence_idx] + 1
        feature_idx = self.features.get_indexer(unique_hashes + WORD)
        scores = np.zeros((len(unique_hashes), len(self.languages)))
        scores[feature_idx >= 0] = self.log_shares[feature_idx[feature_idx >= 0]]
        unscored = np.flatnonzero(feature_idx < 0)
        for order in range(self.max_order, 0, -1):
            word_idx, positions = expand_ranges(
                starts[unscored],
                (ends[unscored] - starts[unscored] - order + 1).clip(0),
            )
            feature_idx = self.features.get_indexer(
                words.hash(positions, positions + order) + order
            )
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            sums = _sum_by_group(word_idx, self.log_shares[feature_idx], len(unscored))
            scores[unscored] = sums / match_counts.clip(1)[:, None]
            unscored = unscored[match_counts == 0]
        return scores[word_codes]


def count_features(labelled_df: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Count features by ``lang``, ``order`` and ``gram`` from rows of ``text`` and ``lang``.

    Words are lowercased runs of letters. N-grams are extracted once per distinct word, padded with
    a space on each side. Rows with a null language are ignored; duplicate rows count each time.
    """
    word_array = regexp_extract_all(lower(sanitize_text("text")), lit(f"{LETTERS}+"), 0)
    tokens_df = labelled_df.where(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        lit(WORD).alias("order"),
        explode(word_array).alias("gram"),
    )
    word_counts_df = settle(tokens_df.groupBy(*tokens_df.columns).count())
    padded = concat(lit(" "), "gram", lit(" "))
    ngrams_by_order = [
        regexp_extract_all(padded, lit(f"(?=((?:{LETTERS}| ){{{order}}}))"), 1)
        for order in range(1, max_order + 1)
    ]
    ngram_counts_df = (
        word_counts_df.select(
            "lang", "count", posexplode(array(*ngrams_by_order)).alias("place", "grams")
        )
        .withColumns({"order": col("place") + 1, "gram": explode("grams")})
        .where(col("gram") != " ")
        .groupBy(*tokens_df.columns)
        .agg(F.sum("count").alias("count"))
    )
    return word_counts_df.unionByName(ngram_counts_df)


def fit_language_model(
    labelled_df: DataFrame, max_order: int = MAX_ORDER, min_share: float = MIN_SHARE
) -> LanguageModel:
    """Fit a model on all rows of ``text`` and ``lang``. Empty input gives one with no languages.

    Regardless of corpus size, each language adds at most ``1 / min_share`` features per order to
    the broadcast. Words with a relative frequency below ``min_share`` in every language stay in a
    DataFrame. N-grams below that threshold in their language back off to shorter n-grams.
    """
    counts_df = count_features(labelled_df, max_order)
    group_keys = ["lang", "order"]
    # Safe to broadcast: one row per language and order, regardless of corpus size.
    totals_df = broadcast(
        counts_df.groupBy(*group_keys).agg(F.sum("count").alias("total"))
    )
    shares_df = skew_aware_join(counts_df, totals_df, group_keys).withColumn(
        "share", expr("count / total")
    )
    is_word = col("order") == WORD
    is_frequent = col("share") >= min_share
    frequent_in_any_lang = (
        F.max(is_frequent).over(Window.partitionBy("order", "gram")).alias("frequent")
    )
    features_df = settle(
        shares_df.where(is_word | is_frequent).select(
            *group_keys, "gram", "share", frequent_in_any_lang
        )
    )
    frequent_df = features_df.where("frequent")
    shape = frequent_df.agg(
        countDistinct("order", "gram"), countDistinct("lang")
    ).first()
    if math.prod(shape) > MAX_MODEL_CELLS:
        raise ValueError(
            "The model is too large to send to every executor; raise min_share"
        )

    table = frequent_df.toArrow()
    lang_idx, languages = pd.factorize(table["lang"].to_numpy(), sort=True)
    grams = table["gram"].combine_chunks()
    hashes = np.concatenate(
        [_hash_ngrams(grams[chunk]) for chunk in split_by_size(grams)]
    )
    feature_idx, features = pd.factorize(
        hashes + table["order"].to_numpy().astype(np.uint64)
    )
    frequencies = np.zeros((len(features), len(languages)), np.float32)
    np.add.at(frequencies, (feature_idx, lang_idx), table["share"].to_numpy())
    lowest_share = features_df.agg(least(F.min("share"), lit(min_share))).first()[0]
    floors = np.full((len(features), 1), min_share / UNSEEN_FACTOR, np.float32)
    floors[feature_idx[table["order"].to_numpy() == WORD]] = (
        lowest_share / UNSEEN_FACTOR
    )
    log_shares = np.log(frequencies.clip(floors))
    model = LanguageModel(list(languages), pd.Index(features), log_shares, max_order)
    if model.languages and lowest_share < min_share:
        rare_words_df = _compute_word_gains(
            features_df.where("NOT frequent"), model, lowest_share / UNSEEN_FACTOR
        )
        model = replace(model, rare_words=settle(rare_words_df))
    release(features_df)
    return model


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] from each row's full ``text``.

    Null texts, texts without letters, and all texts under a model with no languages get ``und``
    and a score of 0. Ties are broken alphabetically, so a text in an unknown script gets the
    first language, with a score of one divided by the number of languages.
    """
    if not model.languages:
        default_columns = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        return docs_df.select("doc_id").withColumns(default_columns)
    keyed_df = docs_df.select("doc_id", _text_digest())
    predictions_df = skew_aware_join(
        keyed_df, _identify_distinct_texts(docs_df, model), ["digest"], "left"
    )
    return predictions_df.select("doc_id", "lang_pred", "score")


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` scores above ``min_score`` in a known language.

    If the model has no languages, only texts without letters are filtered out.
    """
    if not model.languages:
        return docs_df.where(sanitize_text("text").rlike(_LETTER.pattern))
    predictions_df = _identify_distinct_texts(docs_df, model)
    low_score_df = settle(
        predictions_df.where(col("score") <= min_score).select("digest")
    )
    release(predictions_df)
    keyed_df = docs_df.select(_text_digest(), struct("*").alias("row"))
    return keyed_df.join(low_score_df, "digest", "left_anti").select("row.*")


def _identify_distinct_texts(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of ``digest``, ``lang_pred`` and ``score`` per distinct text."""
    totals_df = docs_df.select(
        _text_digest(), _language_score_totals(docs_df.sparkSession, "text", model)
    )
    totals_df = totals_df.select("digest", "tally.*").withColumn(
        "n_unknown", size("unknown")
    )
    totals_df = totals_df.withColumn(
        "unknown", when(_is_contested(model), col("unknown"))
    )
    texts_df = scored_df = settle(
        totals_df.drop("gram_gaps").dropDuplicates(["digest"])
    )
    gain_dfs = []
    if model.rare_words is not None and (n_passes := _count_join_passes(texts_df)):
        words_df = texts_df.select("digest", explode("unknown").alias("word"))
        gain_sums = array(
            *(F.sum(col("gains")[lang_idx]) for lang_idx in range(len(model.languages)))
        )
        for pass_idx in range(n_passes):
            batch_df = words_df.where(crc32("digest") % n_passes == pass_idx)
            matched_df = skew_aware_join(batch_df, model.rare_words, ["word"])
            gain_dfs.append(
                settle(matched_df.groupBy("digest").agg(gain_sums.alias("gains")))
            )
        adjusted_totals = zip_with(
            "totals", "gains", lambda total, gain: total + gain * GAIN_UNIT
        )
        scored_df = texts_df.join(reduce(DataFrame.union, gain_dfs), "digest", "left")
        scored_df = scored_df.withColumn("totals", coalesce(adjusted_totals, "totals"))
    max_total = array_max("totals")
    weight = _length_weight()
    odds_sum = aggregate(
        "totals", lit(0.0), lambda acc, total: acc + exp((total - max_total) / weight)
    )
    lang_pred = element_at(
        lit(model.languages), array_position("totals", max_total).cast("int")
    )
    lang_pred = (
        when(col("lettered"), lang_pred).otherwise(UNDETERMINED).alias("lang_pred")
    )
    score = when(col("lettered"), 1 / odds_sum).otherwise(0.0).alias("score")
    predictions_df = settle(scored_df.select("digest", lang_pred, score))
    release(texts_df, *gain_dfs)
    return predictions_df


def _is_contested(model: LanguageModel) -> Column:
    """Return whether rare words could change a text's predicted language or its exact score.

    In the worst case, a rare word cancels the margin from its n-grams and then favours another
    language by the largest gap in ``rare_words``. If the other languages' odds stay negligible even
    when every unknown word does so, the top language scores exactly 1 with or without the gains.
    """
    if model.rare_words is None:
        return lit(False)
    max_gap = (
        model.rare_words.where(col("word").isNotNull()).agg(F.max("gap")).first()[0]
        or 0.0
    )
    max_adjustment = col("gram_gaps") + col("n_unknown") * (max_gap + 2 * GAIN_UNIT)
    safe_margin = math.log(len(model.languages) / VANISHING_ODDS) * _length_weight()
    threshold = array_max("totals") - max_adjustment - safe_margin
    return size(F.filter("totals", lambda total: total >= threshold)) > 1


def _count_join_passes(texts_df: DataFrame) -> int:
    """Return the fewest passes that each join at most ``1 / JOIN_PASSES`` of all unknown words."""
    contested_count = when(col("unknown").isNotNull(), col("n_unknown"))
    n_to_join, n_unknown = texts_df.agg(
        F.sum(contested_count), F.sum("n_unknown")
    ).first()
    return math.ceil(JOIN_PASSES * n_to_join / n_unknown) if n_to_join else 0


def _length_weight() -> Column:
    # Words are far from independent, so normalize scores by the square root of the word count.
    return sqrt(greatest("n_words", lit(1)))


def _compute_word_gains(
    shares_df: DataFrame, model: LanguageModel, floor: float
) -> DataFrame:
    """Compute each word's per-language score gain over its n-gram backoff score."""
    words_df = shares_df.select(
        "lang", "share", _language_score_totals(shares_df.sparkSession, "gram", model)
    )
    word_hash = when(col("tally.n_words") == 1, get("tally.unknown", 0)).alias("word")
    gains, log_shares = [], []
    for lang_idx, language in enumerate(model.languages):
        share = coalesce(F.sum(when(col("lang") == language, col("share"))), lit(floor))
        gains.append(
            ((log(share) - F.min(col("tally.totals")[lang_idx])) / GAIN_UNIT).cast(
                "long"
            )
        )
        log_shares.append(log(share))
    gap = array_max(array(*log_shares)) - array_min(array(*log_shares))
    return words_df.groupBy(word_hash).agg(
        array(*gains).alias("gains"), gap.alias("gap")
    )


def _language_score_totals(
    spark: SparkSession, text: str, model: LanguageModel
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(replace(model, rare_words=None))
    return_type = (
        "struct<lettered: boolean, n_words: long, totals: array<double>, unknown: array<long>, "
        "gram_gaps: double>"
    )
    score_totals = apply_arrow_udf(
        spark,
        lambda texts: broadcast_model.value.tally(texts),
        return_type,
        sanitize_text(text),
    )
    return score_totals.alias("tally")


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text("text"), 256), 1, 32)).alias("digest")


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _hash_ngrams(ngrams: pa.Array) -> np.ndarray:
    batch = WordBatch(ngrams.to_pylist(), LETTERS)
    return batch.hash(batch.text_starts[:-1], batch.text_starts[1:] - 1)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )
