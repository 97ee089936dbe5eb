"""Exact top-k inner-product search using the no-random-access (NRA) algorithm.

Candidates are hash-partitioned into blocks. Within a block each dimension is a sorted list, scanned
in the direction given by the sign of the query weight. The scanned entries give a lower and an
upper bound on each candidate's score, and a query stops once no upper bound outside its top k
reaches the k-th lower bound. Every query block is searched against every candidate block, and the
per-block results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hangarcast.llm.arrays import expand_ranges
from hangarcast.llm.tasks import Columns, map_batches

QUANTIZATION_SCALE = 256
BLOCK_ROWS = 2048
QUERY_BATCH_SIZE = 128
# Check the stopping condition after scanning these fractions of the sorted lists.
SCAN_DEPTHS = (1 / 16, 1 / 2, 7 / 8, 63 / 64, 1)


def quantize(vector: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each vector component to the integer ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or has a norm so large
    (about ``3e9 / scale``) that an inner product could overflow a long.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm_bound = aggregate(
        scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    return when(squared_norm_bound < 9e18, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``vector`` from ``quantize``. Ties go to the smaller id,
    self-matches are excluded, and all candidates are returned if there are fewer than ``k``. Rows
    with a null id or vector are dropped. Ids are deduplicated, keeping the vector that sorts
    first. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_query_blocks, num_candidate_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, candidates)
    )
    query_blocks = _pack_and_replicate_blocks(
        queries, num_query_blocks, num_candidate_blocks
    ).toDF("query_block", "block", "queries")
    candidate_blocks = _pack_and_replicate_blocks(
        candidates, num_candidate_blocks, num_query_blocks
    ).toDF("block", "query_block", "candidates")
    # Set the partition count explicitly, since a block pair is small in bytes but compute-heavy.
    num_partitions = min(num_query_blocks * num_candidate_blocks, 100_000)
    join_keys = ["query_block", "block"]
    block_pairs = query_blocks.repartition(num_partitions, *join_keys).join(
        candidate_blocks.repartition(num_partitions, *join_keys).hint("merge"),
        join_keys,
    )
    matches = map_batches(
        block_pairs,
        partial(_search_block_pairs, k),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(col("rank") <= k)


class SortedLists:
    """A block's vectors as descending lists: one per dimension and one per negated dimension."""

    def __init__(self, vectors: np.ndarray):
        order = np.argsort(-vectors, axis=0)
        values = np.take_along_axis(vectors, order, 0)
        self.rows = np.hstack([order, order[::-1]])
        self.values = np.hstack([values, -values[::-1]])

    def search(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices, their scores, and its stopping depth.

        Ties go to the lower row index. All queries share a single scan of the lists.
        """
        block_size = len(self.rows)
        list_indices = np.arange(self.rows.shape[1])
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        # An unscanned value lies between its list's minimum and the last value scanned.
        min_values = np.tile(self.values[-1], (block_size, 1))
        top_rows = np.empty((len(queries), k), int)
        stop_depths = np.zeros(len(queries), int)
        num_scanned = 0
        for depth in sorted(
            {math.ceil(fraction * block_size) for fraction in SCAN_DEPTHS}
        ):
            if not len(pending := np.flatnonzero(stop_depths == 0)):
                break
            min_values[self.rows[num_scanned:depth], list_indices] = self.values[
                num_scanned:depth
            ]
            max_values, num_scanned = (
                np.maximum(min_values, self.values[depth - 1]),
                depth,
            )
            for query_batch in np.array_split(
                pending, math.ceil(len(pending) / QUERY_BATCH_SIZE)
            ):
                # Scale scores by the block size so that the row index only acts as a tie-breaker.
                scaled_weights = weights[query_batch] * block_size
                lower, upper = (
                    scaled_weights @ bound.T - np.arange(block_size)
                    for bound in (min_values, max_values)
                )
                candidate_mask = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
                done = np.count_nonzero(candidate_mask, axis=1) == k
                top_rows[query_batch[done]] = np.nonzero(candidate_mask[done])[
                    1
                ].reshape(-1, k)
                stop_depths[query_batch[done]] = depth
        # The top-k rows are final but their scores may be partial: read their remaining entries only.
        position, column = np.nonzero(np.isin(self.rows[num_scanned:], top_rows))
        min_values[self.rows[num_scanned + position, column], column] = self.values[
            num_scanned + position, column
        ]
        scores = [(min_values[rows] * weights).sum(1) for rows in top_rows.T]
        return top_rows, np.column_stack(scores), stop_depths


def _pack_and_replicate_blocks(
    df: DataFrame, num_blocks: int, num_replicas: int
) -> DataFrame:
    """Pack rows into ``num_blocks`` blocks, replicated once per block on the other join side."""
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    deduplicated_df = (
        typed_df.groupBy("vec_id").agg(F.min("vector").alias("vector")).dropna()
    )
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int").alias("block")
    packed_df = deduplicated_df.groupBy(block_id).agg(
        collect_list(struct("vec_id", "vector")).alias("rows")
    )
    return packed_df.select(
        "block", explode(sequence(lit(0), lit(num_replicas - 1))), "rows"
    )


def _search_block_pairs(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for block_pair in zip(batch["queries"], batch["candidates"]):
            queries, candidates = (
                block.values.sort(by="vec_id") for block in block_pair
            )
            matrix = _to_matrix(
                pa.concat_arrays([queries.field("vector"), candidates.field("vector")])
            )
            sorted_lists = SortedLists(matrix[len(queries) :])
            # Fetch one extra result, since a query may match itself.
            top_rows, scores, _ = sorted_lists.search(
                matrix[: len(queries)], min(k + 1, len(candidates))
            )
            match_ids = candidates.field("vec_id").to_numpy()[top_rows]
            query_ids = np.broadcast_to(
                queries.field("vec_id").to_numpy()[:, None], match_ids.shape
            )
            non_self_mask = match_ids != query_ids
            scores = scores[non_self_mask].astype(np.int64)
            yield {
                "query_id": query_ids[non_self_mask],
                "vec_id": match_ids[non_self_mask],
                "score": scores,
            }


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Build a zero-padded matrix of doubles, or Python ints if score bounds could lose precision."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    largest_bound = (int(np.abs(matrix).max()) ** 2 + 1) * matrix.size
    return matrix.astype(float if largest_bound < 2**53 else object)
