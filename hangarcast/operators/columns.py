"""Helpers for validating and adding DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str
) -> None:
    """Raise a ValueError listing any missing columns. Matching is case-insensitive, as in Spark."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"The {source_name} lacks these columns: {', '.join(missing_cols)}"
        )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, even if a downstream filter references them.

    With ``withColumns``, predicate pushdown would duplicate each expression into the filter.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))
