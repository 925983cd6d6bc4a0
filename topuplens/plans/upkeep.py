"""Maintenance plans that backfill and restate history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.jobs import backfill, restatement
from topuplens.operators import counters, kpi
from topuplens.plans.inputs import read_archive_orders, create_temp_store
from topuplens.sources.tables import PROVINCES, RECHARGE_NOTICES, TOPIC_LOG
from topuplens.streaming import order_status
from topuplens.streaming.kpi_job import KPI_PREFIX


def recharge_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill totals per minute and province from the archive into a table partitioned by day."""
    store = create_temp_store(spark, "backfill")
    notices = RECHARGE_NOTICES.read(spark, data_dir)
    backfill.backfill(store, notices, PROVINCES.read(spark, data_dir))
    return store.read(backfill.KPI_HISTORY)


def kpi_counter_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild counters from the archive as key-value entries, for recovery after data loss."""
    orders = read_archive_orders(spark, data_dir)
    provinces = PROVINCES.read(spark, data_dir)
    increments = counters.counter_increments(
        kpi.build_kpi_cube(orders), provinces, KPI_PREFIX
    )
    return counters.to_entries(counters.sum_counters(increments))


def late_order_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize daily totals from the archive, then merge in log orders by their start date."""
    store = create_temp_store(spark, "restatement")
    restatement.initialize_totals(store, RECHARGE_NOTICES.read(spark, data_dir))
    restatement.restate(store, TOPIC_LOG.read(spark, data_dir))
    return store.read(restatement.DAY_TOTALS)


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each request's status from the archive, then upsert changes from the stream."""
    store = create_temp_store(spark, "order-status")
    order_status.bootstrap_order_status(store, RECHARGE_NOTICES.read(spark, data_dir))
    records = TOPIC_LOG.stream(spark, data_dir)
    order_status.start_status_updates(records, store, interval_seconds=0).drain()
    return store.read(order_status.ORDER_STATUS)
