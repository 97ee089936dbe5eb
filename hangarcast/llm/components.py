"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from hangarcast.llm.arrays import mark_run_starts
from hangarcast.llm.tasks import Columns, to_numpy_arrays, map_batches, settle
from hangarcast.operators.hot_keys import skew_aware_join
from hangarcast.runtime import release

EDGE_SCHEMA = "node long, parent long"
# Number of Arrow batches of edges that a task contracts at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node id of its component as ``parent``.

    ``edges_df`` holds undirected edges in the same two columns, without nulls. The minimum node
    itself has no output row. Each iteration points every node at its smallest grandparent
    (pointer jumping), roughly halving path lengths, and each task contracts its edges locally.
    No adjacency list is ever collected in one task, so a giant component is safe.
    """
    edges_df = settle(
        map_batches(
            edges_df.select("node", "parent").distinct(), _contract_edges, EDGE_SCHEMA
        )
    )
    while not _is_star_forest(edges_df):
        contracted_df = settle(
            map_batches(
                _shortcut_edges(edges_df).distinct(), _contract_edges, EDGE_SCHEMA
            )
        )
        release(edges_df)
        edges_df = contracted_df
    return edges_df


def star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Reduce the edges to a star forest linking each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return {"node": nodes[is_child], "parent": nodes[root[is_child]]}


def spanning_forest_mask(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return a mask that selects a spanning forest from the given edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    edge_idx = np.arange(len(src))
    in_forest = np.zeros(len(src), bool)
    while len(
        edge_idx := edge_idx[
            root[endpoints[0, edge_idx]] != root[endpoints[1, edge_idx]]
        ]
    ):
        low, high = np.sort(root[endpoints[:, edge_idx]], axis=0)
        order = np.lexsort((low, high))
        min_edges = order[mark_run_starts(high[order])]
        root[high[min_edges]], in_forest[edge_idx[min_edges]] = low[min_edges], True
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return in_forest


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = to_numpy_arrays(chunk)
        yield star_edges(edges["node"], edges["parent"])


def _is_star_forest(edges_df: DataFrame) -> bool:
    children_df = edges_df.select("node", lit(1).alias("parents"))
    parents_df = edges_df.select("parent", lit(0))
    degrees_df = (
        children_df.union(parents_df)
        .groupBy("node")
        .agg(F.sum("parents").alias("parents"), count("*").alias("links"))
    )
    return degrees_df.filter((col("parents") > 0) & (col("links") > 1)).count() == 0


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("own"))
    joined_df = skew_aware_join(edges_df, min_parent_df, ["node"])
    joined_df = skew_aware_join(
        joined_df, min_parent_df.toDF("parent", "above"), ["parent"], "left"
    )
    grandparent = coalesce("above", "parent")
    relinked_node = explode(array("node", greatest("own", grandparent))).alias("node")
    return joined_df.select(
        relinked_node, least("own", grandparent).alias("parent")
    ).filter("node != parent")
