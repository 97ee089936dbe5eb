"""Test language identification against a naive per-word implementation and held-out labels."""

import math
from collections import Counter, defaultdict
from statistics import fmean
from zlib import crc32

import pytest
import regex
from pyspark.sql.functions import col, lit, when

from hangarcast.llm import language, queries
from tests.compare import assert_same_rows
from tests.llm.texts import documents, table

LABELLED_TEXTS = [
    (
        "The children were thinking about the weather and walking through the town.",
        "en",
    ),
    ("Die Kinder dachten über das Wetter nach und gingen durch die Straßen.", "de"),
    ("Les enfants pensaient au temps et marchaient à travers la ville.", "fr"),
    ("Les enfants pensaient au temps et marchaient à travers la ville.", "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *LABELLED_TEXTS,
        ("unlabelled words", None),
        (None, "es"),
        ("", "it"),
        ("123", "pt"),
    ]
    return language.fit_language_model(table(spark, rows, "text string, lang string"))


@pytest.fixture(scope="module")
def lookalikes(spark):
    # Synthetic languages: each has one rare word that resembles the other's common word.
    rows = [("abab " * 199 + "cdcdcd", "aa"), ("cdcd " * 199 + "ababab", "cc")]
    return language.fit_language_model(
        table(spark, rows, "text string, lang string"), min_share=0.01
    )


def naive_identify_language(text):
    def get_char_ngrams(word, order):
        return [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]

    def get_backoff_levels(word):
        return [
            [word],
            *(get_char_ngrams(word, order) for order in (5, 4, 3, 2)),
            list(word),
        ]

    counts = defaultdict(Counter)
    langs = ["de", "en", "fr"]
    for sample, lang in LABELLED_TEXTS:
        for word in regex.findall(r"\p{L}+", sample.lower()):
            for level, ngrams in enumerate(get_backoff_levels(word)):
                counts[lang, level].update(ngrams)
    scores = dict.fromkeys(langs, 0.0)
    words = regex.findall(r"\p{L}+", text.lower())
    for word in words:
        for level, ngrams in enumerate(get_backoff_levels(word)):
            if known := [
                g for g in ngrams if any(g in counts[lang, level] for lang in langs)
            ]:
                for lang, freqs in ((lang, counts[lang, level]) for lang in langs):
                    scores[lang] += fmean(
                        math.log(freqs[g] / freqs.total() or 1e-6) for g in known
                    )
                break
    best = max(langs, key=scores.get)
    return best, 1 / sum(
        math.exp((s - scores[best]) / len(words) ** 0.5) for s in scores.values()
    )


def test_unknown_words_back_off_to_shorter_ngrams(spark, model):
    texts = [
        "THE",
        "die la",
        "rethinkings",
        "Wetterstraße",
        "chantaient",
        "xqz",
        "qüq",
        "日本語 a",
    ]
    predictions_df = language.identify_languages(
        documents(spark, enumerate(texts)), model
    )
    for doc_id, lang, score in predictions_df.collect():
        assert (lang, score) == pytest.approx(
            naive_identify_language(texts[doc_id]), abs=1e-5
        )
    assert [naive_identify_language(text)[0] for text in texts[2:5]] == [
        "en",
        "de",
        "fr",
    ]


def test_handles_edge_cases(spark, model):
    long_text = "die " * 1_000 + "the weather " * 100_000 + "a" * 100_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 3 ́"),
        (4, "日本語"),
        (None, long_text),
        (2, ""),
    ]
    predictions_df = language.identify_languages(documents(spark, rows), model)
    undetermined = [(doc_id, "und", 0.0) for doc_id in (1, 2, 2, 3)]
    assert_same_rows(
        predictions_df, [*undetermined, (4, "de", 1 / 3), (None, "en", 1.0)]
    )
    filtered_df = language.filter_by_language_score(documents(spark, rows), model)
    assert_same_rows(filtered_df, documents(spark, [(None, long_text)]))


def test_empty_model_drops_only_texts_without_letters(spark):
    model = language.fit_language_model(table(spark, [], "text string, lang string"))
    df = documents(spark, [(1, "word"), (2, "12")])
    assert_same_rows(
        language.identify_languages(df, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert [
        row.doc_id for row in language.filter_by_language_score(df, model).collect()
    ] == [1]


def test_min_share_bounds_model_size(corpus):
    model = language.fit_language_model(corpus, max_order=2, min_share=0.01)
    assert 0 < len(model.features) <= len(model.languages) * 3 * 100


def test_joins_counts_to_totals_without_shuffle(spark, model, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fitted = language.fit_language_model(
        table(spark, LABELLED_TEXTS, "text string, lang string")
    )
    assert not any("SortMergeJoin" in plan for plan in written_plans)
    assert fitted.languages == model.languages and set(fitted.features) == set(
        model.features
    )
    feature_indices = fitted.features.get_indexer(model.features)
    assert (fitted.log_shares[feature_indices] == model.log_shares).all()


def test_rare_word_counts_toward_its_training_language(spark):
    # Synthetic languages: each has one rare word that resembles the other's common word.
    rows = [("abab " * 199 + "cdcdcd", "aa"), ("cdcd " * 199 + "ababab", "cc")]
    train_df = table(spark, rows, "text string, lang string")
    model = language.fit_language_model(train_df, min_share=0.01)
    docs_df = documents(
        spark, enumerate(["cdcdcd", "cdcdcd", "ababab " * 4, "abababab"])
    )
    actual = sorted(language.identify_languages(docs_df, model).collect())
    assert [row.lang_pred for row in actual] == ["aa", "aa", "cc", "aa"]
    assert [row.score for row in actual[:3]] == pytest.approx(
        [10 / 11, 10 / 11, 100 / 101]
    )
    filtered_df = language.filter_by_language_score(docs_df, model, min_score=0.95)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


@pytest.mark.parametrize(("contested_words", "passes"), [(0, 0), (10, 1), (1000, 4)])
def test_joins_rare_words_only_for_ambiguous_texts(
    spark, lookalikes, written_plans, contested_words, passes
):
    rows = [
        (1, "abab " * 1000 + "ababab " * 100),
        (2, "cdcd " + "ababab " * contested_words),
    ]
    actual = sorted(
        language.identify_languages(documents(spark, rows), lookalikes).collect()
    )
    assert [row.lang_pred for row in actual] == ["aa", "cc"] and actual[0].score == 1
    assert sum("explode(unknown" in plan for plan in written_plans) == passes


def test_skipping_join_for_unambiguous_texts_preserves_results(
    spark, lookalikes, monkeypatch
):
    # Each rare word narrows the score margin; the prediction flips at 660 occurrences.
    rows = [
        (n_rare, "abab " * 200 + "ababab " * n_rare) for n_rare in range(0, 1500, 5)
    ]
    rows += [
        (-1, None),
        (-1, ""),
        (-2, "12"),
        (-3, "abababab"),
        (None, rows[1][1]),
        *rows[::100],
    ]
    docs_df = documents(spark, rows)
    actual = language.identify_languages(docs_df, lookalikes).collect()
    assert {
        (5, "aa", 1.0),
        (None, "aa", 1.0),
        (1495, "cc", 1.0),
        (-1, "und", 0.0),
    } <= set(actual)
    assert min(row.doc_id for row in actual if row.lang_pred == "cc") == 660
    assert len(actual) == len(rows)
    monkeypatch.setattr(language, "_is_contested", lambda model: lit(True))
    assert Counter(actual) == Counter(
        language.identify_languages(docs_df, lookalikes).collect()
    )
    assert not language.identify_languages(docs_df.limit(0), lookalikes).collect()


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    labels = dict(corpus.select("doc_id", "lang").collect())
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0]
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    corpus.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = queries.document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.97
    )
