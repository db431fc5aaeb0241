"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.llm.frames import staged
from helprank.operators.joins import lookup_join

EDGE_SCHEMA = "node long, root long"
_EDGES_PER_UNION_FIND = 1 << 20


class UnionFind:
    """Vectorized union-find over the ids within one task. Each root is the smallest id in its tree."""

    def __init__(self, ids: np.ndarray):
        self.nodes, self.node_of_row = np.unique(ids, return_inverse=True)
        self.parent = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self.node_of_row[left_rows]
        right = self.node_of_row[right_rows]
        while (roots_differ := self.parent[left] != self.parent[right]).any():
            left = self.parent[left[roots_differ]]
            right = self.parent[right[roots_differ]]
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparent := self.parent[self.parent], self.parent
            ):
                self.parent = grandparent

    @property
    def roots(self) -> np.ndarray:
        return self.nodes[self.parent]

    def edges(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root, preserving connectivity."""
        non_root = self.roots != self.nodes
        return pa.record_batch(
            {"node": self.nodes[non_root], "root": self.roots[non_root]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_UNION_FIND
) -> DataFrame:
    """Map each `node` to the smallest id (`root`) in its component, given edges (node, root) with root < node.

    The smallest id of a component has no row. Adjacency lists are never collected: each step aggregates a minimum per
    node and joins it back, so high-degree nodes are spread across tasks. Each round ends by repartitioning to about
    `edges_per_task` edges per task, contracting each partition locally and materializing the result.
    """
    edges = staged(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        num_partitions = math.ceil(edges.count() / edges_per_task)
        next_edges = _small_star(_large_star(edges)).distinct()
        edges = staged(
            _contract_local_edges(
                next_edges.repartitionById(num_partitions, F.hash("node", "root"))
            )
        )
    return edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup_join(edges, min_neighbours, "node").select(
        source.alias("node"), F.col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to exactly one root and no root points to another."""
    assignments = edges.select(F.explode(F.array("node", "root")).alias("id"), "root")
    return (
        assignments.groupBy("id")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _contract_local_edges(edges: DataFrame) -> DataFrame:
    """Contract the edges in each partition into stars to reduce the number of rounds."""

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        forest = UnionFind(
            np.concatenate([batch["node"].to_numpy(), batch["root"].to_numpy()])
        )
        forest.link(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
        return forest.edges()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _EDGES_PER_UNION_FIND:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)
