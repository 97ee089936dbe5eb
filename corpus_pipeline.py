"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the previous stage's output and the data directory. All but the last preserve
the input schema. Intermediate results are checkpointed to shared storage, so losing an executor
only requires recomputing the lost tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hangarcast.llm import contamination, language, personal_data, pieces, simhash
from hangarcast.llm.example_notes import generate_example_notes
from hangarcast.llm.queries import read_table
from hangarcast.llm.tasks import settle
from hangarcast.runtime import release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a low language ID score, using a model trained on the ``lang`` column.

    Null texts and texts with no letters are dropped. A null ``lang`` alone does not exclude a row.
    If ``lang`` is null in every row, all documents containing a letter are kept.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Rows without PII, including null texts, are kept."""
    return personal_data.mask_pii(
        docs, personal_data.fit_pii_tagger(generate_example_notes(spark))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row and replace ``text`` with the decoded tokens.

    Empty text yields an empty ``token_ids`` array; null text yields null.
    """
    return pieces.tokenize(docs, pieces.load_vocabulary(), decode_into="text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("pii_masking", mask_personal_data),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages in order to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        stage_output = settle(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return STAGES[-1][1](spark, docs, sf_dir)
