"""Drill-down reports on the archived KPIs: failures, durations, amounts, trends and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import durations, outcomes, payments, trends
from topuplens.plans.inputs import read_archive_orders
from topuplens.sources.tables import PAYMENT_NOTICES, PROVINCES, RECHARGE_NOTICES


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed recharges by day, province and result code."""
    return outcomes.summarize_failure_codes(read_archive_orders(spark, data_dir))


def failed_order_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures followed by a success from the same payer within an hour, with recovery time."""
    return outcomes.failure_recovery(read_archive_orders(spark, data_dir))


def recharge_amount_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each province's monthly order count and value by recharge amount."""
    return outcomes.amount_distribution(read_archive_orders(spark, data_dir))


def payer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and recharge amounts for each weekly cohort of new payers."""
    return trends.payer_cohorts(read_archive_orders(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail percentiles of recharge duration per day and province."""
    return durations.exact_percentiles(read_archive_orders(spark, data_dir))


def slowest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten slowest successful recharges."""
    return durations.get_slowest_orders(read_archive_orders(spark, data_dir))


def province_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily rank changes per province, including entries to and exits from the top ten."""
    return trends.rank_movement(
        read_archive_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def province_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which most of a province's recharges failed."""
    return trends.outage_episodes(read_archive_orders(spark, data_dir))


def hourly_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly order count, amount and success rate with the same hour a week earlier."""
    return trends.week_over_week(read_archive_orders(spark, data_dir))


def success_rate_change_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the day-over-day change in the nationwide success rate to provinces."""
    return trends.decompose_rate_change(read_archive_orders(spark, data_dir))


def success_rate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each province's hourly success rate to provide a baseline for its next hour."""
    return trends.smoothed_success_rate(read_archive_orders(spark, data_dir))


def payment_recharge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with recharges, flagging unmatched requests and amount mismatches."""
    return payments.reconcile(
        PAYMENT_NOTICES.read(spark, data_dir), RECHARGE_NOTICES.read(spark, data_dir)
    )


def payment_fulfilment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily payment-to-recharge latency and how many paid requests were fulfilled."""
    return payments.fulfilment_delays(
        PAYMENT_NOTICES.read(spark, data_dir), RECHARGE_NOTICES.read(spark, data_dir)
    )
