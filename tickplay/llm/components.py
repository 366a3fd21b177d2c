"""Connected components of the near-duplicate graph.

In each iteration, every task contracts its local edges into stars, and then each edge's smaller
endpoint is replaced by its parent (pointer jumping). Edges are partitioned by their larger endpoint,
so a component that covers most of the corpus stays distributed across all tasks. Dense clusters of
duplicates converge in two or three iterations, and a chain of length n in about log(n).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickplay.llm.salting import salted_join
from tickplay.llm.tiles import rebatch_by_group
from tickplay.session import materialize

_LINK_BATCH_SIZE = 1_000_000


class UnionFind:
    """Vectorized union-find over the nodes in a batch of rows."""

    def __init__(self, row_nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(row_nodes, return_inverse=True)
        self._parent = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Union the nodes at the given row indices, pairwise."""
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while True:
            left = self._parent[left]
            right = self._parent[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                self._parent, grandparent := self._parent[self._parent]
            ):
                self._parent = grandparent

    def roots(self) -> np.ndarray:
        """Return the root (smallest connected node) for each entry in `nodes`."""
        return self.nodes[self._parent]


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each connected `node` with its component's minimum node (`root`) and ID (`component_id`).

    `edges` has the long columns `node` and `root`; `nodes` maps each `node` to its `least_id`.
    """
    stars = _find_component_roots(edges)
    members = stars.union(stars.select("root").distinct().select("root", "root"))
    members_with_ids = materialize(
        members.join(nodes.select("node", "least_id"), "node"), "members"
    )
    components = members_with_ids.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.count("*").alias("rows")
    )
    components = materialize(components, "components")
    labels = salted_join(
        members_with_ids.drop("least_id"), components.drop("rows"), ["root"], components
    )
    return materialize(labels, "labels")


def _find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its component's minimum node (`root`), excluding the roots."""
    edges = input_edges.filter(F.col("node") != F.col("root")).select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        stars = materialize(
            partitioned_edges.mapInArrow(
                _contract_links, "node long, root long, is_parent boolean"
            ),
            "stars",
        )
        parents = stars.filter("is_parent").select(
            F.col("node").alias("root"), F.col("root").alias("above")
        )
        star_sizes = stars.groupBy("root").agg(F.count("*").alias("rows"))
        stars_with_parents = materialize(
            salted_join(stars, parents, ["root"], star_sizes), "stars"
        )
        if stars_with_parents.filter(
            ~F.col("is_parent") | F.col("above").isNotNull()
        ).isEmpty():
            return stars.select("node", "root")
        edges = stars_with_parents.select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars. Only the task that owns a node emits its single `is_parent` edge."""
    for edges in rebatch_by_group(batches, ["node"], _LINK_BATCH_SIZE):
        num_edges = len(edges)
        union_find = UnionFind(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        union_find.link(np.arange(num_edges), np.arange(num_edges, 2 * num_edges))
        is_parent = np.zeros(len(union_find.nodes), bool)
        is_parent[union_find.node_of_row[:num_edges]] = True
        roots = union_find.roots()
        stars = pa.record_batch(
            {"node": union_find.nodes, "root": roots, "is_parent": is_parent}
        )
        yield stars.filter(roots != union_find.nodes)
