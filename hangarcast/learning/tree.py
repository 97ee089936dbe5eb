"""Represent a fitted decision tree as a node table and as column expressions.

Models are published as node tables, which are human-readable and store feature values rather
than category indices, so scoring needs no other artifacts. The tree is applied as a ``CASE``
expression that Spark compiles into the scan, with no feature vectors, join or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from hangarcast.defaults import FEATURES, FEATURES_WITH_SENSOR
from hangarcast.functions.numbers import all_not_null
from hangarcast.operators.columns import require_columns
from hangarcast.runtime import create_literal_table

NODE_TABLE = (
    "node_id bigint, left_id bigint, right_id bigint, feature_index int, threshold double, "
    "left_values array<double>, negatives bigint, positives bigint"
)
NO_CHILD = -1

# The tree is inlined into the query plan, so its size is validated on load.
MAX_NODES = 20_000


class Node(NamedTuple):
    """One row of the node table. Class counts cover the training rows that reached the node."""

    node_id: int
    left_id: int = NO_CHILD
    right_id: int = NO_CHILD
    feature_index: int = 0
    threshold: float = 0.0
    left_values: tuple[float, ...] = ()
    negatives: int = 0
    positives: int = 0

    @property
    def is_leaf(self) -> bool:
        """Whether the node has no split."""
        return self.feature_index == 0

    @property
    def feature(self) -> str:
        """The name of the column that an internal node splits on."""
        return FEATURES_WITH_SENSOR[self.feature_index - 1]

    @property
    def risk(self) -> float:
        """The fraction of the node's training rows with a positive label."""
        return self.positives / (self.positives + self.negatives)

    @property
    def prediction(self) -> float:
        """The majority class: 1 if an event is predicted. Ties resolve to 0."""
        return float(self.positives > self.negatives)

    @property
    def goes_left(self) -> str:
        """The SQL predicate that routes a row to an internal node's left child."""
        if self.left_values:
            return f"{self.feature} IN ({', '.join(map(_double_literal_sql, self.left_values))})"
        return f"{self.feature} <= {_double_literal_sql(self.threshold)}"

    def as_leaf(self) -> Node:
        """Return a copy of the node without its split and children."""
        return Node(self.node_id, negatives=self.negatives, positives=self.positives)


class DecisionTree:
    """A binary decision tree rooted at the node with the smallest id.

    ``features`` lists the standard features, plus the sensor mean if any node splits on it.
    """

    def __init__(self, nodes: Iterable[Node]) -> None:
        self.nodes = {node.node_id: node for node in nodes}
        if not self.nodes:
            raise ValueError("The model has no nodes")
        self.root = self.nodes[min(self.nodes)]
        self._parents: dict[int, Node] = {}
        bfs_order = self._walk()
        self.leaves = [node for node in bfs_order if node.is_leaf]
        split_features = {node.feature for node in bfs_order if not node.is_leaf}
        self.features = (
            FEATURES if split_features <= set(FEATURES) else FEATURES_WITH_SENSOR
        )
        self._sizes = dict.fromkeys(self.nodes, 1)
        for node in reversed(bfs_order[1:]):
            self._sizes[self._parents[node.node_id].node_id] += self._sizes[
                node.node_id
            ]

    @classmethod
    def from_table(cls, table: DataFrame) -> DecisionTree:
        """Load a tree from a node table. A row is a leaf if neither of its child ids exists."""
        require_columns(table, Node._fields, "node table")
        rows = table.select(*Node._fields).take(MAX_NODES + 1)
        if len(rows) > MAX_NODES:
            raise ValueError(f"The model has more than {MAX_NODES} nodes")
        nodes = [
            Node(*row)._replace(left_values=tuple(row.left_values)) for row in rows
        ]
        node_ids = {node.node_id for node in nodes}
        return cls(
            n if node_ids & {n.left_id, n.right_id} else n.as_leaf() for n in nodes
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the tree as a node table."""
        return create_literal_table(spark, sorted(self.nodes.values()), NODE_TABLE)

    def path_to(self, node: Node) -> list[Node]:
        """Return the path from the root to ``node``."""
        path = [node]
        while path[-1].node_id in self._parents:
            path.append(self._parents[path[-1].node_id])
        return path[::-1]

    def cut_at(self, max_depth: int) -> DecisionTree:
        """Return a pruned tree in which every node at ``max_depth`` is a leaf."""
        depths = {node: len(self.path_to(node)) - 1 for node in self.nodes.values()}
        return DecisionTree(
            node.as_leaf() if d == max_depth else node
            for node, d in depths.items()
            if d <= max_depth
        )

    def prediction(self) -> Column:
        """Return a column that is 1 if an event is predicted, else 0. Null if any feature is null."""
        return self._at_leaf(lambda leaf: _double_literal_sql(leaf.prediction))

    def risk(self) -> Column:
        """Return the risk of each row's leaf. Undersampling inflates it above the true rate."""
        return self._at_leaf(lambda leaf: _double_literal_sql(leaf.risk))

    def leaf_id(self) -> Column:
        """Return the ``node_id`` of each row's leaf."""
        return self._at_leaf(lambda leaf: f"{leaf.node_id:d}L")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn("prediction", self.prediction())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk`` and ``prediction`` columns."""
        return df.withColumns({"risk": self.risk(), "prediction": self.prediction()})

    def leaves_allowed_by(self, features: Collection[str]) -> Column:
        """Return the ids of the leaves each row could reach if only ``features`` were known."""

        def reachable_leaves_sql(subtree_root: Node) -> str:
            if subtree_root.is_leaf:
                return f"array({subtree_root.node_id:d}L)"
            branches, stack = [], [subtree_root]
            while stack:
                node = stack.pop()
                if node.is_leaf or node.feature in features:
                    branches.append(self._case(node, reachable_leaves_sql, features))
                else:
                    stack += self._children(node)
            return f"concat({', '.join(branches)})"

        return expr(reachable_leaves_sql(self.root))

    def _at_leaf(self, to_sql: Callable[[Node], str]) -> Column:
        return when(all_not_null(self.features), expr(self._case(self.root, to_sql)))

    def _children(self, node: Node) -> tuple[Node, Node]:
        return self.nodes[node.left_id], self.nodes[node.right_id]

    def _walk(self) -> list[Node]:
        """Validate the tree, record each node's parent and return the nodes breadth-first."""
        bfs_order = [self.root]
        for node in bfs_order:
            if not 0 <= node.feature_index <= len(FEATURES_WITH_SENSOR):
                raise ValueError(
                    f"Node {node.node_id} tests unknown feature {node.feature_index}"
                )
            for child in () if node.is_leaf else (node.left_id, node.right_id):
                if (
                    child not in self.nodes
                    or child in self._parents
                    or child == self.root.node_id
                ):
                    raise ValueError(
                        f"The nodes do not form a tree below node {node.node_id}"
                    )
                self._parents[child] = node
                bfs_order.append(self.nodes[child])
        return bfs_order

    def _case(
        self,
        node: Node,
        to_sql: Callable[[Node], str],
        features: Collection[str] = FEATURES_WITH_SENSOR,
    ) -> str:
        """Build SQL that follows splits on ``features``, calling ``to_sql`` where each path ends.

        Only the smaller subtree is nested; the larger one extends the same ``CASE``. Nesting depth
        is therefore logarithmic in the tree size, so deep trees cannot overflow Spark's analyzer.
        """
        branches = []
        while not node.is_leaf and node.feature in features:
            smaller, larger = sorted(
                self._children(node), key=lambda n: self._sizes[n.node_id]
            )
            predicate = (
                node.goes_left
                if smaller.node_id == node.left_id
                else f"NOT {node.goes_left}"
            )
            branches.append(
                f"WHEN {predicate} THEN {self._case(smaller, to_sql, features)}"
            )
            node = larger
        return (
            f"CASE {' '.join(branches)} ELSE {to_sql(node)} END"
            if branches
            else to_sql(node)
        )


def _double_literal_sql(value: float) -> str:
    return f"double('{float(value)!r}')"
