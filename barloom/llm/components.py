"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, pmod, xxhash64

from barloom.llm.columns import attach_by_shuffle
from barloom.scratch import materialize, temporary_tables

EDGES_PER_TASK = 1_000_000


def component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return a materialized ``(node, root)`` row per non-root node, where ``root`` is its component's smallest node.

    ``edges`` has two integer columns and may contain duplicates and self-loops. Each iteration contracts edges
    within partitions, then shortens paths with large-star and small-star steps (Kiveris et al., 2014), until the
    graph is a star forest. Every step is written to shared storage, so losing an executor reruns only its tasks.
    """
    endpoints = edges.columns
    edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).where("node != root")
    with temporary_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(edges)
        while True:
            edges = checkpoint(_contract_edges(edges, edges_per_task))
            if _is_star_forest(edges):
                return materialize(edges, "components")
            edges = checkpoint(_large_star(edges, checkpoint(_min_neighbours(edges))))
            edges = checkpoint(_small_star(edges, checkpoint(_min_neighbours(edges))))


def local_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edges ``left``-``right``."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def _contract_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edge_arrays = [
            np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            for batch in batches
        ]
        if edge_arrays:
            nodes, (left, right) = np.unique(
                np.hstack(edge_arrays), return_inverse=True
            )
            roots = nodes[local_component_roots(len(nodes), left, right)]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    partitioned = edges.repartitionById(
        num_partitions, pmod(xxhash64("node", "root"), num_partitions).cast("int")
    )
    return partitioned.mapInArrow(contract_partition, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, outgoing)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.where("outgoing > 0 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = attach_by_shuffle(
        edges, col("root"), min_neighbours, spread_by=col("node")
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    joined = attach_by_shuffle(
        edges, col("node"), min_neighbours, spread_by=col("root")
    )
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
