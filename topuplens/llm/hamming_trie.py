"""Hamming distance self-join of 64-bit values using pairwise traversal of a binary trie.

Nodes at the same depth are traversed in pairs, and a pair is pruned as soon as the distance between
its prefixes exceeds the threshold. Spark expands the top of the trie four bits at a time until both
nodes of a pair fit in one task, which traverses the rest bit by bit. Spark expands dense subtries
further, so no cluster of values has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    lit,
    shiftrightunsigned,
)

from topuplens.llm.components import find_component_roots
from topuplens.operators.scaling import broadcast_if_small
from topuplens.workspace import materialize

NODE_VALUES = 200_000
_STEP_BITS = 4
_PAIRS_AT_ONCE = 50_000


def find_hamming_edges(
    values: DataFrame, max_distance: int, node_values: int = NODE_VALUES
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting all values within ``max_distance`` bits.

    ``values`` has one column of distinct longs and should be materialized. Each task finds all
    matching pairs for its two nodes but returns only a spanning forest, which has the same
    connected components. A task holds at most ``2 * node_values`` values.
    """
    # Use a row for the root, because a literal would make Catalyst plan a Cartesian product.
    pairs = values.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    subtries = []
    for depth in range(_STEP_BITS, 65, _STEP_BITS):
        keyed = values.toDF("value").withColumn(
            "node", shiftrightunsigned("value", 64 - depth)
        )
        is_oversized = (count("*") > node_values).alias("crowded")
        nodes = materialize(keyed.groupBy("node").agg(is_oversized))
        pairs = materialize(_expand_child_pairs(pairs, nodes, max_distance))
        members = (
            keyed.join(broadcast_if_small(nodes.filter("crowded")), "node", "left_anti")
            .groupBy("node")
            .agg(collect_list("value").alias("members"))
        )
        pair_nodes = explode(array_distinct(array("left", "right")))
        sides = (
            pairs.filter("not crowded")
            .withColumn("node", pair_nodes)
            .join(members, "node")
        )
        subtries.append(
            sides.select(lit(depth).alias("depth"), "left", "right", "members")
        )
        pairs = pairs.filter("crowded")
        if not pairs.count():
            break

    def join_pair(sides: pa.Table) -> pa.Table:
        return _join_subtries(sides, max_distance)

    by_pair = reduce(DataFrame.union, subtries).groupBy("depth", "left", "right")
    return by_pair.applyInArrow(join_pair, "left long, right long")


def _expand_child_pairs(
    pairs: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    """Return the child node pairs within ``max_distance``, each unordered pair once."""
    children = pairs.select("left", "right").toDF("left_parent", "right_parent")
    for side in ("left", "right"):
        child_nodes = nodes.select(
            shiftrightunsigned("node", _STEP_BITS).alias(f"{side}_parent"),
            col("node").alias(side),
            col("crowded").alias(f"{side}_crowded"),
        )
        children = children.join(child_nodes, f"{side}_parent")
    left, right = col("left"), col("right")
    return (
        children.filter(bit_count(left.bitwiseXOR(right)) <= max_distance)
        .filter((col("left_parent") != col("right_parent")) | (left <= right))
        .select(
            left, right, (col("left_crowded") | col("right_crowded")).alias("crowded")
        )
    )


def _join_subtries(sides: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of the matching pairs between two nodes, or within one node."""
    members = [
        np.sort(side.values.to_numpy().view(np.uint64)) for side in sides["members"]
    ]
    values = np.concatenate(members)
    nodes = roots = np.empty(0, np.int32)
    for left, right in _iter_near_pairs(
        members, sides["depth"][0].as_py(), max_distance
    ):
        nodes, roots = find_component_roots(
            np.append(nodes, left), np.append(roots, right)
        )
    signed = values.view(np.int64)
    non_root = nodes != roots
    return pa.table({"left": signed[nodes[non_root]], "right": signed[roots[non_root]]})


def _iter_near_pairs(
    members: list[np.ndarray], depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching pairs as indices into the concatenated sorted values of one or two nodes.

    Each node is an index range. Node pairs are traversed depth-first in batches to bound memory
    use. For a pair of leaves, all remaining bits are compared at once.
    """
    values = np.concatenate(members)
    distance = ((int(values[0]) ^ int(values[-1])) >> (64 - depth)).bit_count()
    root_pair = [
        0,
        len(members[0]),
        len(values) - len(members[-1]),
        len(values),
        distance,
    ]
    stack = [(depth, np.array(root_pair, np.int32)[:, None])]
    prefix_sums = {}
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0][is_leaf_pair]
        right = pairs[2][is_leaf_pair]
        matches = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        if matches.any():
            yield left[matches], right[matches]
        if is_leaf_pair.all():
            continue

        if depth not in prefix_sums:
            bits = (values >> np.uint64(63 - depth) & np.uint64(1)).astype(np.int32)
            prefix_sums[depth] = np.cumulative_sum(
                bits, dtype=np.int32, include_initial=True
            )
        ones = prefix_sums[depth]
        a_lo, a_hi, b_lo, b_hi, distance = pairs.compress(~is_leaf_pair, axis=1)
        a_split = a_hi - ones[a_hi] + ones[a_lo]
        b_split = b_hi - ones[b_hi] + ones[b_lo]
        children = np.block(
            [
                [a_lo, a_split, a_lo, a_split],
                [a_split, a_hi, a_split, a_hi],
                [b_lo, b_split, b_split, b_lo],
                [b_split, b_hi, b_hi, b_split],
                [distance, distance, distance + 1, distance + 1],
            ]
        )
        a_lo, a_hi, b_lo, b_hi, distance = children
        is_candidate = (
            (a_lo < a_hi) & (b_lo < b_hi) & (a_lo <= b_lo) & (distance <= max_distance)
        )
        children = children.compress(is_candidate, axis=1)
        for start in range(0, children.shape[1], _PAIRS_AT_ONCE):
            stack.append((depth + 1, children[:, start : start + _PAIRS_AT_ONCE]))
