"""Recurrences that window functions cannot express, as each result depends on the previous one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    element_at,
    lit,
    sequence,
    transform,
)

# Each append copies the array, so results are accumulated and appended in blocks of this size.
_BLOCK_SIZE = 64


def scan_array(
    items: Column, step: Callable[[Column, Column], Column], data_type: str
) -> Column:
    """Scan a non-empty array, returning ``step(previous_result, item)`` for each item.

    ``previous_result`` is null for the first item. ``data_type`` is the SQL type of each result.
    """

    def append_item(acc: Column, item: Column) -> Column:
        return concat(acc, array(step(element_at(acc, -1), item)))

    def append_block(acc: Column, block: Column) -> Column:
        block_results = aggregate(block, F.slice(acc, -1, 1), append_item)
        return concat(acc, F.slice(block_results, 2, _BLOCK_SIZE))

    block_starts = sequence(lit(1), array_size(items), lit(_BLOCK_SIZE))
    blocks = transform(block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE))
    results = aggregate(blocks, array(lit(None).cast(data_type)), append_block)
    return F.slice(results, 2, array_size(items))
