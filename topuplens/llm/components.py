"""Find the connected components of a graph of any size by iterative per-partition contraction."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize, create_empty_df

EDGES_PER_TASK = 500_000


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component.

    As an edge list, the result has the same connectivity with one edge per node, however dense
    the input graph is.
    """
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return nodes, nodes[roots]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of ``edges`` (left, right) with the smallest node in its ``component``.

    Each task contracts its partition of the edges to local roots. A node with several local roots
    connects them in a smaller graph, which is contracted in turn until no edges remain. A task
    holds about ``links_per_task`` edges, even if they are skewed toward one node or component.
    """
    levels = []
    edges = materialize(
        edges.select("left", "right").filter(col("left") != col("right"))
    )
    # A node has at most one row per task, so window partitions stay small.
    smallest_root = F.min("root").over(Window.partitionBy("node"))
    is_first = row_number().over(Window.partitionBy("node").orderBy("root")) == 1
    while n_edges := edges.count():
        partitioned = _partition_edges(
            edges, math.ceil(n_edges / links_per_task), seed=len(levels)
        )
        local_roots = partitioned.mapInArrow(_contract_edges, "node long, root long")
        level = materialize(
            local_roots.withColumns({"component": smallest_root, "first": is_first})
        )
        levels.append(level.filter("first").select("node", "component"))
        edges = (
            level.filter("root != component")
            .select("root", "component")
            .toDF("left", "right")
        )

    if not levels:
        return create_empty_df(edges.sparkSession, "node long, component long")
    components = levels.pop()
    for level in reversed(levels):
        merged = skew_safe_join(
            level, components.toDF("component", "merged"), ["component"], ["node"]
        )
        component = coalesce("merged", "component").alias("component")
        components = materialize(merged.select("node", component))
    return components


def _partition_edges(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Co-locate edges by their lower-hashed endpoint, so that long paths also contract.

    Unlike hash partitioning, range partitioning can split one node's edges across partitions.
    """
    hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("left", "right")]
    return edges.repartitionByRange(n_partitions, least(*hashes), greatest(*hashes))


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = find_component_roots(
            edges["left"].to_numpy(), edges["right"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
