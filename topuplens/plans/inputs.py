"""Shared inputs for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators.notices import extract_archive_orders, extract_log_orders
from topuplens.operators.scaling import repartition_if_few_splits
from topuplens.sinks.store import Store
from topuplens.sources.tables import RECHARGE_NOTICES, TOPIC_LOG
from topuplens.workspace import create_work_dir


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic log, repartitioning if needed to parallelize message parsing."""
    return repartition_if_few_splits(TOPIC_LOG.read(spark, data_dir))


def read_log_orders(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    """Read orders from the topic log."""
    return extract_log_orders(messages(spark, data_dir), *extra_fields)


def read_archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders from the archive."""
    return extract_archive_orders(RECHARGE_NOTICES.read(spark, data_dir))


def read_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the orders from the archive and the topic log."""
    archive_orders = read_archive_orders(spark, data_dir)
    log_orders = read_log_orders(spark, data_dir)
    return archive_orders.unionByName(log_orders, allowMissingColumns=True)


def create_temp_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared work directory for a single job run."""
    return Store(spark, create_work_dir(spark, label).path)
