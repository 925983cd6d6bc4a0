"""Low-cost, sketch-based estimates of non-additive metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.jobs.payer_summaries import PAYER_SKETCHES, summarise_payers
from topuplens.operators import sketches
from topuplens.plans.inputs import (
    read_log_orders,
    read_archive_orders,
    create_temp_store,
)


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and estimate distinct requests and payers per day and province."""
    return sketches.estimate_distinct_counts(read_log_orders(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail percentiles of recharge duration."""
    return sketches.hourly_duration_quantiles(read_log_orders(spark, data_dir))


def approx_heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which payers account for at least 0.5% of all orders."""
    return sketches.find_heavy_hitter_payers(read_log_orders(spark, data_dir))


def approx_rolling_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day distinct payers from one stored sketch per archived day."""
    store = create_temp_store(spark, "payer-sketches")
    summarise_payers(store, read_archive_orders(spark, data_dir))
    return sketches.estimate_rolling_payers(store.read(PAYER_SKETCHES))
