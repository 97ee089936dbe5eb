"""Build synthetic text and test DataFrames whose column names collide with operator columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hangarcast.llm.example_notes import random_pseudoword
from hangarcast.runtime import create_literal_table

CONFLICTING_COLUMN_NAMES = (
    "_key_hash block component_id count digest end fingerprint first found gram item_id key label "
    "lang_pred order payload rank root row score signature source_id spans start token_ids"
).split()


def words(count: int, seed: object) -> list[str]:
    rng = Random(str(seed))
    return [random_pseudoword(rng) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and a column for each conflicting name."""
    df = create_literal_table(spark, rows, schema).coalesce(3)
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit(f"my {name}") for name in extra_columns})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")
