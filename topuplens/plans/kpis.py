"""Business KPIs by day, hour, minute and province, plus province rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import kpi, notices, outcomes, trends
from topuplens.plans.inputs import read_all_orders, read_log_orders, read_archive_orders
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.sources.tables import LANDED_VALUES, PROVINCES


def kpi_day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, successes, revenue, success rate and mean duration from the log."""
    return kpi.summarize_kpis(read_log_orders(spark, data_dir), "day")


def kpi_hour_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order count, success count and success rate from the log."""
    return kpi.success_by_hour(read_log_orders(spark, data_dir))


def kpi_minute_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute successful recharge count and revenue per minute from the log."""
    return kpi.revenue_by_minute(read_log_orders(spark, data_dir))


def kpi_province_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, success count and success rate per day and province from the log."""
    return kpi.success_by_province(
        read_log_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def kpi_channel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for each sales channel in the log messages."""
    return kpi.summarize_kpis(
        read_log_orders(spark, data_dir, "channel"), "day", "channel"
    )


def kpi_settled_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the archive and log, keeping only the latest notice per request."""
    return kpi.summarize_kpis(
        outcomes.deduplicate_orders(read_all_orders(spark, data_dir)), "day"
    )


def kpi_landed_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute daily KPIs from landed raw messages, which are kept beyond broker retention."""
    return kpi.summarize_kpis(
        notices.extract_landed_orders(LANDED_VALUES.read(spark, data_dir)), "day"
    )


def kpi_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived orders at day, hour, minute and province grain in a single pass."""
    return kpi.aggregate_all_grains(read_archive_orders(spark, data_dir))


def top_provinces_by_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by successful recharges for each day in the archive."""
    return kpi.top_by_success(
        read_archive_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def top_provinces_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten provinces by success rate for each day in the archive."""
    return kpi.top_by_rate(
        read_archive_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def kpi_running_totals_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily running totals after each 2-second batch, for auditing the dashboard."""
    return trends.running_totals(read_log_orders(spark, data_dir), BATCH_SECONDS)


def kpi_minute_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled minute series with cumulative daily revenue and a rolling success rate."""
    return trends.minute_series(read_log_orders(spark, data_dir))


def kpi_week_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive and log into weekly and monthly KPIs, per province and nationwide."""
    return trends.week_month_rollup(
        read_all_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )
