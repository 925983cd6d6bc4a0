"""Duration statistics for successful recharges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    count,
    desc,
    shiftright,
    when,
    zeroifnull,
)

from topuplens.operators.kpi import DEFAULT_TOP_N, rank_within_groups
from topuplens.operators.notices import filter_successful
from topuplens.operators.scaling import with_running_aggregates

PERCENTILES = (50, 95, 99)
_BLOCK_BITS = 14


def duration_histogram(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count successful ``orders`` per group and exact duration."""
    return (
        filter_successful(orders)
        .groupBy(*keys, "times_ms")
        .agg(count("*").alias("orders"))
    )


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each bin's cumulative count (``last_rank``) and its group's total count (``samples``).

    Running sums are computed in 16-second blocks to avoid sorting an entire group.
    """
    bins = with_running_aggregates(
        histogram,
        keys,
        order=[value_col],
        block=shiftright(value_col, _BLOCK_BITS),
        preceding={"faster": (F.sum, count_col)},
        overall={"samples": (F.sum, count_col)},
    )
    return bins.withColumn("last_rank", zeroifnull("faster") + col(count_col))


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of a group of bins from :func:`with_ranks`."""
    reaches_percentile = col("last_rank") * 100 >= col("samples") * percent
    return F.min(when(reaches_percentile, col(value_col))).alias(f"p{percent}_ms")


def exact_percentiles(
    orders: DataFrame, keys: Sequence[str] = ("day", "province_code")
) -> DataFrame:
    """Compute nearest-rank duration percentiles, min, max and the count of negative durations."""
    duration = col("times_ms")
    bins = with_ranks(duration_histogram(orders, keys), keys, "times_ms", "orders")
    return bins.groupBy(*keys).agg(
        F.sum("orders").alias("success"),
        F.min(duration).alias("min_ms"),
        *(nearest_rank_percentile("times_ms", percent) for percent in PERCENTILES),
        F.max(duration).alias("max_ms"),
        F.sum(when(duration < 0, col("orders")).otherwise(0)).alias("negative"),
    )


def get_slowest_orders(orders: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each day's slowest successful orders. Duplicate notices are ranked separately."""
    output_cols = ["request_id", "province_code", "times_ms"]
    order_by = [desc("times_ms"), asc("request_id"), asc_nulls_first("province_code")]
    candidates = filter_successful(orders).select("day", *output_cols)
    return rank_within_groups(candidates, ["day"], order_by, top_n).select(
        "day", "place", *output_cols
    )
