"""K-means clustering of provinces by daily load curve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from topuplens.operators.kpi import aggregate_measures
from topuplens.operators.notices import filter_valid_start_time
from topuplens.workspace import materialize

NUM_CLUSTERS = 3
_HOURS = range(24)

Centroids = dict[int, list[float]]


def compute_load_curves(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Return each listed province's order count, 24 hourly shares and earliest peak hour."""
    by_hour = map_from_entries(collect_list(struct(col("hour").cast("int"), "total")))
    curve = transform(
        sequence(lit(0), lit(23)),
        lambda hour: zeroifnull(col("by_hour")[hour]) / col("total"),
    )
    return (
        aggregate_measures(filter_valid_start_time(orders), "province_code", "hour")
        .groupBy("province_code")
        .agg(F.sum("total").alias("total"), by_hour.alias("by_hour"))
        .join(provinces, "province_code")
        .select("province_code", "total", curve.alias("curve"))
        .withColumn(
            "peak_hour", array_position("curve", array_max("curve")).cast("int") - 1
        )
    )


def cluster_load_curves(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Assign each province to the ``cluster`` whose centroid is nearest to its load curve.

    Lloyd's algorithm is initialized by grouping morning, afternoon and evening peaks, which MLlib's
    k-means does not support. The result is deterministic and never worse than that heuristic. Only
    the three centroids are collected to the driver.
    """
    curves = materialize(compute_load_curves(orders, provinces))
    peak = col("peak_hour")
    assigned = curves.withColumn(
        "cluster", when(peak <= 11, 0).when(peak <= 16, 1).otherwise(2)
    )
    # Round so that floating-point summation order cannot prevent convergence.
    mean_curve = array(*(F.round(avg(col("curve")[hour]), 12) for hour in _HOURS))
    centroids: Centroids = {}
    while True:
        new_centroids = _reseed_empty_clusters(
            curves, dict(assigned.groupBy("cluster").agg(mean_curve).collect())
        )
        if new_centroids == centroids:
            break
        centroids = new_centroids
        assigned = _assign_clusters(curves, centroids)
    return assigned.select("province_code", "total", "peak_hour", "cluster")


def _assign_clusters(curves: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster`` and the squared ``distance`` to its centroid."""

    def build_candidate(cluster: int) -> Column:
        squared_diffs = zip_with(
            "curve", lit(centroids[cluster]), lambda x, y: (x - y) ** 2
        )
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), lit(cluster).alias("cluster"))

    nearest = array_min(array(*map(build_candidate, centroids)))
    return curves.withColumn("nearest", nearest).select(*curves.columns, "nearest.*")


def _reseed_empty_clusters(curves: DataFrame, centroids: Centroids) -> Centroids:
    """Reseed each empty cluster with the farthest curve, unless its distance is negligible."""
    for cluster in range(NUM_CLUSTERS):
        if centroids and cluster not in centroids:
            farthest = (
                _assign_clusters(curves, centroids)
                .orderBy(desc("distance"), "province_code")
                .first()
            )
            if farthest.distance > 1e-18:
                centroids = {**centroids, cluster: farthest.curve}
    return centroids
