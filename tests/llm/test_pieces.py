"""Test tokenization against SentencePiece, a naive BPE implementation and round-trip decoding."""

import os
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import col

from hangarcast.llm import pieces, queries
from hangarcast.llm.arrays import GOLDEN_GAMMA, mix64
from hangarcast.runtime import create_literal_table
from tests.compare import get_physical_plan
from tests.llm.texts import documents, generate_text

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tabs\tand\r\nbreaks\x00",
    "日本語 😀 ﬁ ё 𝔘",
    "<s> </s> <unk> <0x41>",
    "1234567890",
    " " * 150 + "=" * 131,
    "abra" * 40,
    generate_text(60, "plain"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary()


@pytest.fixture(scope="module")
def model():
    model_path = Path(os.environ[pieces.FOLDER_VARIABLE]) / pieces.MODEL_FILE
    return sentencepiece.SentencePieceProcessor(model_file=str(model_path))


def naive_token_ids(model, text, key, dropout):
    """Encode text using BPE with hash-based dropout, rescanning all pairs for each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = model.piece_to_id(left + right)
            draw = mix64((key + offset * GOLDEN_GAMMA + piece_id) % 2**64) / 2**64
            if not model.is_unknown(piece_id) and draw >= dropout:
                candidates.append(
                    (-model.get_score(piece_id), index, offset, left + right)
                )
        if not candidates:
            break
        _, index, offset, merged = min(candidates)
        symbols[index : index + 2] = [(offset, merged)]
    symbol_pieces = [
        (
            [f"<0x{byte:02X}>" for byte in s.encode()]
            if model.is_unknown(model[s])
            else [s]
        )
        for _, s in symbols
    ]
    return [model[piece] for group in symbol_pieces for piece in group]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, corpus, vocabulary, model
):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS)).unionByName(
        corpus, allowMissingColumns=True
    )
    rows = (
        pieces.tokenize(docs, vocabulary, dropout=0)
        .select("text", "token_ids")
        .toArrow()
    )
    assert rows["token_ids"].to_pylist() == model.encode(rows["text"].to_pylist())


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_bpe_dropout_matches_naive_implementation(spark, vocabulary, model, dropout):
    rows = [(-7 * index, text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    ids = pieces.encode(spark, col("text"), col("doc_id"), vocabulary, dropout)[
        "token_ids"
    ]
    for key, text, actual in (
        documents(spark, rows).select("doc_id", "text", ids).collect()
    ):
        assert actual == naive_token_ids(model, text, key, dropout)
        assert model.decode(actual) == text


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(
    spark, vocabulary
):
    docs = documents(
        spark, [(doc_id, generate_text(200, "same")) for doc_id in (1, 1, 2, None)]
    )

    def collect_token_ids(df, **options):
        rows = pieces.tokenize(df, vocabulary, **options).collect()
        return {(row.doc_id, tuple(row.token_ids)) for row in rows}

    baseline = collect_token_ids(docs)
    assert len({tokens for _, tokens in baseline}) == len(baseline) == 3
    assert collect_token_ids(docs.repartition(1)) == baseline
    assert not collect_token_ids(docs, seed=1) & baseline


def test_edge_case_texts_round_trip(spark, vocabulary):
    texts = [
        None,
        "▁",
        "a ▁b▁",
        "x" * 200_000,
        generate_text(120_000, "long"),
        *EDGE_CASE_TEXTS,
    ]
    tokens = pieces.tokenize(documents(spark, enumerate(texts)), vocabulary)
    rows = (
        pieces.detokenize(tokens, vocabulary, "decoded")
        .orderBy("doc_id")
        .toArrow()
        .to_pydict()
    )
    assert rows["decoded"] == texts
    assert rows["token_ids"][0] is None and rows["token_ids"][5] == []
    assert rows["n_tokens"] == [len(ids or []) for ids in rows["token_ids"]]


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary, model):
    id_lists = [
        None,
        [],
        [model.bos_id(), model["▁a"], model.eos_id()],
        [None, -1, 0, 10**6, 258],
    ]
    df = create_literal_table(
        spark, [(ids,) for ids in id_lists], "token_ids array<int>"
    )
    texts = [row.text for row in pieces.detokenize(df, vocabulary).collect()]
    assert texts == [None, "", "a", "�" * 5]


def test_corpus_tokenization_is_lossless(spark, corpus_dir, corpus):
    tokens = queries.sampled_token_ids(spark, corpus_dir)
    assert get_physical_plan(tokens).count("in_slices(") == 1
    assert tokens.filter("lossless").count() == corpus.count()


def test_empty_input(spark, vocabulary):
    assert pieces.tokenize(documents(spark, []), vocabulary).collect() == []
