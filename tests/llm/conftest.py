"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from hangarcast.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus_dir(large_fleet: str) -> str:
    """Path to the corpus tables, which share a directory with the fleet tables."""
    return large_fleet


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents")
