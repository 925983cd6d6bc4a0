"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of order rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from topuplens.functions.times import format_day, to_utc_date
from topuplens.operators.durations import PERCENTILES
from topuplens.operators.notices import filter_successful

# 2**14 HyperLogLog (HLL) registers: at most 16 KiB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# Bounds the relative rank error of quantiles at 0.1%.
_QUANTILE_ACCURACY = 1000
# Keeps the count error for frequent payers below 0.03% of all orders.
_TRACKED_PAYERS = 10_000
_MERGE_SHARDS = 512


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS)


def estimate_distinct_counts(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct requests and payers per day and province code."""
    return orders.groupBy("day", "province_code").agg(
        count("*").alias("total"),
        hll_sketch_estimate(_distinct_sketch("request_id")).alias("requests"),
        hll_sketch_estimate(_distinct_sketch("payer")).alias("payers"),
    )


def daily_payer_sketches(orders: DataFrame) -> DataFrame:
    """Aggregate successful orders with a non-null payer into a daily count and HLL payer sketch."""
    return (
        filter_successful(orders)
        .filter(isnotnull("payer"))
        .groupBy(to_utc_date("started_at").alias("order_date"))
        .agg(count("*").alias("success"), _distinct_sketch("payer").alias("payers"))
    )


def estimate_rolling_payers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct payers over trailing windows of ``window_days`` calendar days.

    ``sketches`` is the output of :func:`daily_payer_sketches`.
    """
    day_offset = col("age")

    def estimate_payers(days: int) -> Column:
        merged_sketch = hll_union_agg(when(day_offset < days, col("payers")))
        return hll_sketch_estimate(merged_sketch).alias(f"payers_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(format_day(date_add("order_date", day_offset)).alias("day"))
        .agg(
            F.sum(when(day_offset == 0, col("success"))).alias("success"),
            *map(estimate_payers, window_days),
        )
        .filter(isnotnull("success"))
    )


def hourly_duration_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate duration percentiles per day and hour. Each estimate is an observed value."""
    quantiles = percentile_approx(
        "times_ms", [p / 100 for p in PERCENTILES], _QUANTILE_ACCURACY
    )
    percentile_cols = [
        quantiles[index].alias(f"p{p}_ms") for index, p in enumerate(PERCENTILES)
    ]
    return (
        filter_successful(orders)
        .groupBy("day", "hour")
        .agg(count("*").alias("success"), *percentile_cols)
    )


def find_heavy_hitter_payers(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all payers with at least ``min_share`` of the orders that have a payer, in one pass.

    The threshold is 90% of ``min_share``, so underestimated counts cause no false negatives.
    Per-task sketches are merged in two stages to keep the final merge small on a large cluster.
    """
    if not 0.003 <= min_share <= 1:
        raise ValueError("the sketch resolves shares from 0.003 to 1")
    threshold = 0.9 * min_share
    max_items_tracked = lit(_TRACKED_PAYERS)
    sketch = call_function("approx_top_k_accumulate", "payer", max_items_tracked)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    # Fewer than 1 / threshold payers can exceed the threshold.
    top_payers = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / threshold))
    )
    return (
        orders.filter(isnotnull("payer"))
        .select("payer", (spark_partition_id() % _MERGE_SHARDS).alias("shard"))
        .groupBy("shard")
        .agg(count("*").alias("orders"), sketch.alias("sketch"))
        # Merging zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(lit("all shards"))
        .agg(F.sum("orders").alias("all_orders"), merged_sketch.alias("sketch"))
        .select("all_orders", inline(top_payers).alias("payer", "payer_orders"))
        .filter(col("payer_orders") >= col("all_orders") * threshold)
        .select("payer", "all_orders", "payer_orders")
    )
