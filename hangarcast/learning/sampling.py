"""Splitting and undersampling of labelled rows.

Sampling is a deterministic function of each row's key. It needs no shuffle or sort, and is
reproducible regardless of row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, row_number, when

from hangarcast.functions.chance import deterministic_uniform
from hangarcast.functions.numbers import safe_divide
from hangarcast.learning.settings import DEFAULT_TREE_SETTINGS, TreeSettings

LINE_ID = ("line_id",)


def is_holdout(
    settings: TreeSettings = DEFAULT_TREE_SETTINGS, key_cols: Sequence[str] = LINE_ID
) -> Column:
    """Return whether a row is in the holdout set. Rows with the same key share a split."""
    return (
        deterministic_uniform("split", settings.seed, *key_cols)
        < settings.holdout_share
    )


def assign_fold(
    folds: int,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    key_cols: Sequence[str] = LINE_ID,
) -> Column:
    """Return a row's 1-based cross-validation fold."""
    return (deterministic_uniform("fold", settings.seed, *key_cols) * folds).cast(
        "int"
    ) + 1


def negative_sampling_rate(positives: int, total: int, factor: float | None) -> float:
    """Return the sampling rate for negatives: ``factor`` times the positive rate, capped at 1.

    When positives are rare, the default factor yields about 60% negatives and 40% positives.
    """
    return 1.0 if factor is None or total == 0 else min(1.0, factor * positives / total)


def is_sampled(
    label: Column,
    sampling_rate: float,
    settings: TreeSettings = DEFAULT_TREE_SETTINGS,
    key_cols: Sequence[str] = LINE_ID,
) -> Column:
    """Return a predicate that keeps all positives and samples negatives at ``sampling_rate``."""
    return (label == 1) | (
        deterministic_uniform("balance", settings.seed, *key_cols) < sampling_rate
    )


def count_classes(df: DataFrame) -> DataFrame:
    """Return one row with ``total_rows``, ``positives`` and ``negatives``."""
    return df.agg(
        count("*").alias("total_rows"),
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def with_undersampling_columns(
    df: DataFrame, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Eagerly count the classes, then add the ``keep_chance`` probability and ``kept`` flag."""
    counts = count_classes(df).first()
    sampling_rate = negative_sampling_rate(
        counts.positives, counts.total_rows, settings.balance_factor
    )
    label = col("label")
    return df.withColumns(
        {
            "keep_chance": when(label == 1, 1.0).otherwise(sampling_rate),
            "kept": is_sampled(label, sampling_rate, settings),
        }
    )


def select_balanced_rows(flagged_df: DataFrame) -> DataFrame:
    """Return all positives and the negatives sampled by ``with_undersampling_columns``."""
    return flagged_df.filter("kept").drop("keep_chance", "kept")


def index_labels_by_frequency(df: DataFrame) -> DataFrame:
    """Return each label's count and share, indexed from 0 by descending frequency."""
    rank_window = Window.orderBy(desc("row_count"), "label")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy("label")
        .agg(count("*").alias("row_count"))
        .select(
            "label",
            (row_number().over(rank_window) - 1).alias("label_index"),
            "row_count",
            safe_divide(col("row_count"), F.sum("row_count").over(full_window)).alias(
                "share"
            ),
        )
    )
