"""Fit models on the archive and apply them to later traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.jobs import risk_scoring
from topuplens.models import (
    anomalies,
    duration_mixture,
    failure_factors,
    load_clusters,
    volume_forecast,
)
from topuplens.operators.notices import extract_archive_orders
from topuplens.plans.inputs import (
    read_log_orders,
    read_archive_orders,
    create_temp_store,
)
from topuplens.sources.tables import PROVINCES, RECENT_NOTICES, RECHARGE_NOTICES


def duration_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each province's fast and slow duration modes and the share of orders in the slow mode."""
    return duration_mixture.fit_duration_modes(read_archive_orders(spark, data_dir))


def failure_factor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate failure rate multipliers for each province, hour of day and day."""
    return failure_factors.fit_failure_factors(read_archive_orders(spark, data_dir))


def province_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster provinces into three groups by daily load curve."""
    provinces = PROVINCES.read(spark, data_dir)
    return load_clusters.cluster_load_curves(
        read_archive_orders(spark, data_dir), provinces
    )


def recharge_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a failure risk model on the archive, save it, and score the orders in the log."""
    store = create_temp_store(spark, "failure-risk")
    risk_scoring.train(store, read_archive_orders(spark, data_dir))
    return risk_scoring.score(store, read_log_orders(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly volume per province for the latest archived week, using earlier weeks."""
    week_start = volume_forecast.get_latest_week_start(
        RECHARGE_NOTICES.read(spark, data_dir)
    )
    provinces = PROVINCES.read(spark, data_dir)
    return volume_forecast.backtest_week(
        read_archive_orders(spark, data_dir), provinces, week_start
    )


def kpi_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in the log where provincial or national KPIs deviate from their baseline."""
    recent_orders = extract_archive_orders(RECENT_NOTICES.read(spark, data_dir))
    baselines = anomalies.fit_baselines(
        read_archive_orders(spark, data_dir), recent_orders
    )
    return anomalies.detect_anomalous_intervals(
        read_log_orders(spark, data_dir), baselines
    )
