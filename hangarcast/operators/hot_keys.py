"""Joins, running totals and surrogate keys that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from hangarcast.runtime import cached, materialize

# Groups with more rows than this are split across multiple tasks.
TASK_ROWS = 100_000
# Broadcast up to this many hot keys; above that, fall back to a shuffle join.
MAX_BROADCAST_KEYS = 100_000


def skew_aware_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key in ``df``.

    Spark splits a skewed partition only if both sides come directly from a shuffle. When
    ``other`` was just aggregated by the join key, Spark reuses that partitioning instead and the
    hot key stays in one task. Adding a hash of the key to the join forces new shuffles.
    A side that turns out to be small at runtime is still broadcast.
    """
    left_types = dict(df.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[name] != right_types[name] for name in keys):
        raise TypeError(
            f"Equal values hash alike only if {keys} has the same types on both sides"
        )
    key_hash = xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    task_rows: int | None = TASK_ROWS,
) -> DataFrame:
    """Add per-group ``<col>_so_far`` and ``<col>_total`` for each non-null column in ``sum_cols``.

    The running total is ordered by ``order_col`` and includes the current row; ties are ordered
    arbitrarily. Group sizes are counted eagerly. Regular groups then use a window, while skewed
    groups are range-partitioned and summed in parallel. Pass ``task_rows=None`` to skip the
    count when all groups are known to be small.
    """
    if task_rows is None:
        return _with_window_totals(df, group_cols, order_col, sum_cols)
    group_sizes = df.groupBy(*group_cols).count()
    with cached(
        group_sizes.filter(col("count") > task_rows).drop("count")
    ) as cached_hot_keys:
        num_hot_keys = cached_hot_keys.count()
        if not num_hot_keys:
            return _with_window_totals(df, group_cols, order_col, sum_cols)
        hot_keys = materialize(cached_hot_keys)
    if num_hot_keys <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    regular_rows = skew_aware_join(df, hot_keys, group_cols, "left_anti")
    skewed_rows = skew_aware_join(df, hot_keys, group_cols, "left_semi")
    return _with_window_totals(
        regular_rows, group_cols, order_col, sum_cols
    ).unionByName(
        _with_range_partitioned_totals(skewed_rows, group_cols, order_col, sum_cols)
    )


def _with_window_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    frames = {
        "so_far": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in sum_cols
            for suffix, frame in frames.items()
        }
    )


def _with_range_partitioned_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    # The source partition id breaks ties, so even one repeated value is split across ranges. Both
    # partition ids are materialized, because a recomputation could assign them differently.
    tagged = materialize(df.withColumn("_source", spark_partition_id()))
    num_partitions = _get_shuffle_partitions(df)
    partitioned = tagged.repartitionByRange(
        num_partitions, *group_cols, order_col, "_source"
    ).drop("_source")
    ranged = materialize(partitioned.withColumn("_range", spark_partition_id()))

    range_keys = [*group_cols, "_range"]
    subtotals = ranged.groupBy(*range_keys).agg(*(F.sum(c).alias(c) for c in sum_cols))
    offsets = _with_window_totals(subtotals, group_cols, "_range", sum_cols).select(
        *range_keys,
        struct(*((col(f"{c}_so_far") - col(c)).alias(c) for c in sum_cols)).alias(
            "_before"
        ),
        struct(*(col(f"{c}_total").alias(c) for c in sum_cols)).alias("_all"),
    )
    return (
        _with_window_totals(
            ranged.repartitionById(num_partitions, "_range"),
            range_keys,
            order_col,
            sum_cols,
        )
        .join(offsets, range_keys)
        .withColumns(
            {f"{c}_so_far": col(f"_before.{c}") + col(f"{c}_so_far") for c in sum_cols}
        )
        .withColumns({f"{c}_total": col(f"_all.{c}") for c in sum_cols})
        .drop("_range", "_before", "_all")
    )


def with_surrogate_key(
    df: DataFrame,
    id_col: str,
    by: Sequence[str] | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add a 64-bit surrogate key that does not depend on row order or partitioning.

    The key hashes the ``by`` columns (default: all) and the row's index among its duplicates, so
    duplicates are sampled independently. Identical rows are shuffled as a single count and then
    expanded again in blocks.
    """
    input_cols = df.columns
    row_counts = df.groupBy(*input_cols).agg(count("*").alias("_copies"))
    block_starts = sequence(lit(1), "_copies", lit(task_rows))
    # Fix the partition count, because the blocks are far smaller than the rows they expand to.
    blocks = row_counts.withColumn("_first", explode(block_starts)).repartition(
        _get_shuffle_partitions(df), *input_cols, "_first"
    )
    copy_indices = sequence("_first", least(col("_first") + task_rows - 1, "_copies"))
    expanded = blocks.withColumn("_copy", explode(copy_indices))
    return expanded.select(
        xxhash64(*(by or input_cols), "_copy").alias(id_col), *input_cols
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
