"""Connected components for near-duplicate graphs, which have many small clusters and a few dense ones."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ontime.operators.lookup import lookup_join
from ontime.sources.scratch import write_through

EDGE_SCHEMA = "node long, lower long"


class UnionFind:
    """Union-find over the nodes of one batch. Reduces any number of edges to a forest with fewer edges than nodes."""

    def __init__(self, values: np.ndarray):
        self._nodes, self._places = np.unique(values, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each pair of nodes, given as ``left`` and ``right`` indices into the input values."""
        edge_roots = self._roots[self._places[np.stack([left, right])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(self._roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            edge_roots = self._roots[edge_roots]

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its tree."""
        non_root_mask = self._roots != np.arange(len(self._roots))
        return pa.record_batch(
            [self._nodes[non_root_mask], self._nodes[self._roots[non_root_mask]]],
            names=["node", "lower"],
        )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, lower)`` edges to one edge per node, pointing to the smallest node in its component.

    Roots have no row of their own. Each iteration hooks both endpoints of every edge to their smallest neighbours and
    contracts the edges within each batch, until the graph is a star forest; see Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019. Rows are never grouped by component.
    """
    edges = write_through(edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA))
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("node_least"))
        labelled_edges = lookup_join(
            lookup_join(edges, min_neighbours, ["node"]),
            min_neighbours.toDF("lower", "lower_least"),
            ["lower"],
        )
        hook_targets = labelled_edges.selectExpr(
            "node", "node_least AS a", "coalesce(lower_least, lower) AS b"
        )
        hooked_edges = hook_targets.selectExpr(
            "explode(array(node, greatest(a, b))) AS node", "least(a, b) AS lower"
        )
        edges = write_through(
            hooked_edges.filter("node > lower")
            .distinct()
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, true AS down), struct(lower AS node, false AS down)))"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(down) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forest = UnionFind(
            np.concatenate([column.to_numpy() for column in batch.columns])
        )
        forest.connect(np.arange(len(batch)), np.arange(len(batch)) + len(batch))
        yield forest.links()
