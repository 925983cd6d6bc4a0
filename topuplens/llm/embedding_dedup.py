"""Find near-duplicate embeddings with cross-polytope LSH and cosine similarity verification.

Large duplicate groups are cheap because their pairs are never materialized as rows:

1. Identical vectors are deduplicated into one vector, weighted by their count.
2. Very similar vectors form *clusters*, each represented by a leader and a radius.
3. Leaders are hashed to multiprobe buckets. Oversized buckets are split into bounded tiles, each
   verified with one matrix product. By the triangle inequality, the angle between two leaders
   usually resolves all pairs between their clusters. A tile returns counts and a spanning forest.
4. Ambiguous cluster pairs fall back to pairwise comparison of their members.
"""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from topuplens.llm.components import connected_components, find_component_roots
from topuplens.llm.cross_polytope import CrossPolytopeLSH, normalize_rows
from topuplens.llm.words import group_by_parent_index, offsets
from topuplens.operators.scaling import skew_safe_join
from topuplens.workspace import materialize

MIN_COSINE = 0.93
RECALL = 0.999
CHUNK_VECTORS = 1024
# Maximum cluster radius as a fraction of the maximum link angle. Keeping it below 0.5 guarantees
# that all members of a cluster are linked to each other.
CLUSTER_RADIUS_FRACTION = 0.2
# Upper bound on the rounding error of an angle computed from a cosine.
_ANGLE_TOLERANCE = 1e-6
_HASH_BATCH_SIZE = 2**16


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    chunk_vectors: int = CHUNK_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per id in ``vectors`` (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if their double-precision cosine is at
    least ``min_cosine``. There are no false positives. The LSH tables are sized to the data so that
    a pair at the threshold is found with probability at least ``recall``, higher for closer pairs.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that vector.

    A row has no links if its id or label is null, or if its vector is null, empty or zero or has a
    null or non-finite element. Rows are deduplicated by id, keeping the greatest valid label and
    vector. Other columns are ignored, and empty input returns an empty result.
    """
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & _is_finite_nonzero("embedding")
    )
    space = struct("label", size("embedding").alias("dimensions")).alias("space")
    point = when(is_valid, struct(space, col("embedding").alias("vector")))
    digest = struct(
        *(xxhash64(lit(half), "point").alias(half) for half in ("high", "low"))
    )
    points = materialize(
        vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(point).alias("point"))
        .withColumn("digest", digest)
    )
    distinct = materialize(
        points.filter("point is not null")
        .groupBy("digest", "point.space", "point.vector")
        .agg(F.min("vec_id").alias("id"), count("*").alias("weight"))
    )

    angle = math.acos(min_cosine)
    space_counts = distinct.groupBy("space").count()
    dimensions, max_count = space_counts.agg(
        F.max("space.dimensions"), F.max("count")
    ).first()
    search_angle = angle * (1 + 2 * CLUSTER_RADIUS_FRACTION)
    n_buckets = (max_count or 0) / chunk_vectors
    index = CrossPolytopeLSH.tuned(
        dimensions or 1, n_buckets, search_angle, recall, seed
    )

    members = materialize(
        _assign_leader_clusters(
            distinct, index, angle * CLUSTER_RADIUS_FRACTION, chunk_vectors
        )
    )
    leader_edges = materialize(
        _find_leader_edges(members, index, min_cosine, chunk_vectors)
    )
    member_edges = materialize(_find_member_edges(members, leader_edges, min_cosine))
    edges = leader_edges.select("leader", "linked").union(
        member_edges.select("leader", "linked")
    )
    components = connected_components(edges.toDF("left", "right")).toDF(
        "leader", "component"
    )

    n_links = (
        col("clump_weight") - 1 + zeroifnull("by_leader") + zeroifnull("by_member")
    )
    duplicates = materialize(
        members.join(components, "leader", "left")
        .join(
            leader_edges.groupBy("leader").agg(F.sum("n_links").alias("by_leader")),
            "leader",
            "left",
        )
        .join(
            member_edges.groupBy("id").agg(F.sum("n_links").alias("by_member")),
            "id",
            "left",
        )
        .select(
            "digest",
            n_links.alias("n_links"),
            coalesce("component", "leader").alias("root"),
        )
        .filter("n_links > 0")
    )
    component_id = coalesce("root", "vec_id")
    return skew_safe_join(
        points.drop("point"), duplicates, ["digest"], ["vec_id"]
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return is_finite & exists(vector_col, lambda x: x != 0)


def _assign_leader_clusters(
    points: DataFrame, index: CrossPolytopeLSH, radius: float, chunk_vectors: int
) -> DataFrame:
    """Add each point's cluster ``leader``, and the cluster's ``radius`` and ``clump_weight``.

    Per chunk and in id order, a point joins the first leader within ``radius`` or becomes a leader.
    """

    def cluster_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.drop_columns(["bucket", "chunk", "chunks"]).sort_by("id")
        unit_vectors = _to_unit_vectors(chunk)
        cosines = unit_vectors @ unit_vectors.T
        in_radius = np.triu(cosines > math.cos(radius) + _ANGLE_TOLERANCE, 1)
        indices = np.arange(len(chunk))
        leaders = indices.copy()
        for i in np.flatnonzero(in_radius.any(axis=1)):
            if leaders[i] == i:
                leaders[in_radius[i] & (leaders == indices)] = i
        is_follower = leaders != indices
        radii = np.zeros(len(chunk))
        np.maximum.at(
            radii,
            leaders[is_follower],
            _cosines_to_angles(cosines[leaders, indices][is_follower])
            + _ANGLE_TOLERANCE,
        )
        weights = np.bincount(leaders, chunk["weight"].to_numpy()).astype(np.int64)
        return (
            chunk.append_column("leader", chunk["id"].take(leaders))
            .append_column("radius", pa.array(radii[leaders]))
            .append_column("clump_weight", pa.array(weights[leaders]))
        )

    bucket = _lsh_buckets(replace(index, tables=1, probes=1))[0]
    chunked = _split_buckets(
        materialize(points.withColumn("bucket", bucket)), chunk_vectors
    )
    schema = f"{points.schema.toDDL()}, leader long, radius double, clump_weight long"
    return chunked.groupBy("space", "bucket", "chunk").applyInArrow(
        cluster_chunk, schema
    )


def _find_leader_edges(
    members: DataFrame, index: CrossPolytopeLSH, min_cosine: float, chunk_vectors: int
) -> DataFrame:
    """Return a row per ``leader`` and tile in which it has new links or ambiguous candidates.

    ``n_links`` counts the vectors linked to its entire cluster, ``linked`` is the smallest leader
    reachable through those links, and ``unsure`` lists leaders whose clusters may partially match.
    """
    max_angle = math.acos(min_cosine)

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids, radii, weights = (
            tile[name].to_numpy() for name in ("id", "radius", "clump_weight")
        )
        search_angle = min(math.pi, max_angle + 2 * radii.max() + _ANGLE_TOLERANCE)
        left, right, cosines = _find_new_candidates(tile, index, math.cos(search_angle))
        margin = radii[left] + radii[right]
        ambiguous = np.abs(_cosines_to_angles(cosines) - max_angle) < margin
        ambiguous_ids = group_by_parent_index(
            pa.array(ids[right[ambiguous]]), left[ambiguous], len(ids)
        )
        confirmed = ~ambiguous & (cosines >= min_cosine)
        left, right = left[confirmed], right[confirmed]
        n_links = np.bincount(
            np.append(left, right), weights[np.append(right, left)], len(ids)
        )
        linked = ids.copy()
        nodes, roots = find_component_roots(left, right)
        linked[nodes] = ids[roots]
        columns = {"leader": ids, "n_links": n_links.astype(np.int64), "linked": linked}
        has_candidates = (n_links > 0) | (ambiguous_ids.value_lengths().to_numpy() > 0)
        return pa.table(columns | {"unsure": ambiguous_ids}).filter(has_candidates)

    leaders = members.filter("id = leader").select(
        "space", "id", "vector", "radius", "clump_weight"
    )
    hashed = materialize(leaders.withColumn("buckets", _lsh_buckets(index)))
    chunked = _split_buckets(
        hashed.withColumn("bucket", explode("buckets")), chunk_vectors
    )
    return (
        chunked.withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("chunks", "other")
        .groupBy("space", "bucket", "low", "high")
        .applyInArrow(
            verify_tile, "leader long, n_links long, linked long, unsure array<long>"
        )
    )


def _find_new_candidates(
    tile: pa.Table, index: CrossPolytopeLSH, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices and cosines of a tile's similar pairs that share no earlier bucket."""
    unit_vectors = _to_unit_vectors(tile)
    cosines = unit_vectors @ unit_vectors.T
    similar = np.triu(cosines >= min_cosine, 1)
    if tile["low"][0] != tile["high"][0]:
        chunks = tile["chunk"].to_numpy()
        similar &= chunks[:, None] != chunks
    rows = np.flatnonzero(similar.any(axis=1))
    columns = np.flatnonzero(similar.any(axis=0))
    similar = similar[rows][:, columns]
    buckets = (
        pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1, index.probes)
    )
    for probes in buckets.transpose(1, 2, 0):
        if not similar.any():
            break
        earlier_probes = np.where(probes < tile["bucket"][0].as_py(), probes, -1)
        for left_buckets, right_buckets in product(
            earlier_probes[:, rows], probes[:, columns]
        ):
            similar &= left_buckets[:, None] != right_buckets
    row_indices, column_indices = np.nonzero(similar)
    left = rows[row_indices]
    right = columns[column_indices]
    return left, right, cosines[left, right]


def _find_member_edges(
    members: DataFrame, leader_edges: DataFrame, min_cosine: float
) -> DataFrame:
    """Count ``n_links`` from each member (``id``, ``leader``) to ambiguous cluster ``linked``."""

    def compare_clusters(pair: pa.Table) -> pa.Table:
        vectors = _to_unit_vectors(pair)
        leaders = pair["leader"].to_numpy()
        similar = np.triu(vectors @ vectors.T >= min_cosine) & (
            leaders[:, None] != leaders
        )
        n_links = (similar | similar.T) @ pair["weight"].to_numpy()
        linked = np.where(leaders == leaders.min(), leaders.max(), leaders.min())
        columns = {
            "id": pair["id"],
            "leader": leaders,
            "n_links": n_links,
            "linked": linked,
        }
        return pa.table(columns).filter(n_links > 0)

    return (
        leader_edges.select(
            col("leader").alias("left"), explode("unsure").alias("right")
        )
        .withColumn("leader", explode(array("left", "right")))
        .join(members.select("leader", "id", "weight", "vector"), "leader")
        .groupBy("left", "right")
        .applyInArrow(
            compare_clusters, "id long, leader long, n_links long, linked long"
        )
    )


def _lsh_buckets(index: CrossPolytopeLSH) -> Column:
    """Return all LSH buckets of the ``vector`` column, ordered by hash table."""
    per_vector = index.tables * index.probes

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        buckets = np.empty((len(vectors), per_vector), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                indices, math.ceil(len(indices) * length / _HASH_BATCH_SIZE)
            ):
                matrix = vectors.take(rows).flatten().to_numpy().reshape(-1, length)
                buckets[rows] = index.buckets(normalize_rows(matrix)).reshape(
                    -1, per_vector
                )
        return pa.ListArray.from_arrays(
            offsets([per_vector] * len(vectors)), buckets.ravel()
        )

    return arrow_udf(hash_vectors, "array<long>")("vector")


def _split_buckets(df: DataFrame, chunk_vectors: int) -> DataFrame:
    """Split each bucket into ``chunks`` of about ``chunk_vectors`` rows, indexed by ``chunk``."""
    n_chunks = ceil(count("*") / chunk_vectors).alias("chunks")
    oversized = materialize(
        df.groupBy("space", "bucket").agg(n_chunks).filter("chunks > 1")
    )
    return (
        skew_safe_join(df, oversized, ["space", "bucket"], ["id"])
        .fillna({"chunks": 1})
        .withColumn("chunk", pmod(xxhash64("id"), col("chunks")))
    )


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    return normalize_rows(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
