"""Ingestion queries: parsing, validation and data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topuplens.operators import notices, quality, repairs
from topuplens.operators.kpi import CUBE_KEYS
from topuplens.plans.inputs import (
    read_log_orders,
    messages,
    read_archive_orders,
    create_temp_store,
)
from topuplens.sources.tables import LANDED_VALUES, PROVINCES, TOPIC_LOG
from topuplens.streaming.kpi_job import QUARANTINE

_ORDER_COLUMNS = ("request_id", *CUBE_KEYS, "success", "money", "times_ms")


def notice_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log message into six string fields, all null if it is not a JSON object."""
    parsed = notices.parse_messages(messages(spark, data_dir))
    return parsed.select(*notices.POSITION_COLUMNS, "is_object", *notices.JSON_FIELDS)


def recharge_order_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log recharge orders with calendar keys, province, success flag, amount and duration."""
    return read_log_orders(spark, data_dir).select(
        *notices.POSITION_COLUMNS, *_ORDER_COLUMNS
    )


def rejected_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their log position, raw message and rejection reason."""
    store = create_temp_store(spark, "quarantine")
    with store.transaction() as transaction:
        classified = notices.classify_records(messages(spark, data_dir))
        transaction.add(QUARANTINE, notices.filter_rejected(classified))
    return store.read(QUARANTINE)


def rejected_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that rule-based repairs would recover from quarantined records."""
    recovered = repairs.repair_rejected_orders(
        rejected_record_quarantine(spark, data_dir)
    )
    return recovered.select(*notices.POSITION_COLUMNS, "reason", *_ORDER_COLUMNS)


def intake_quality_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid orders, other-service records and rejected records per topic and hour."""
    return quality.intake_by_hour(notices.classify_records(messages(spark, data_dir)))


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each service's JSON fields and types, and when they first appeared."""
    return quality.profile_json_fields(messages(spark, data_dir))


def unknown_province_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived province codes missing from the lookup table, with order counts and amounts."""
    return quality.find_unmatched_codes(
        read_archive_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def province_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map padded or zero-stripped province codes in the log to their canonical codes."""
    return repairs.suggest_code_corrections(
        read_log_orders(spark, data_dir), PROVINCES.read(spark, data_dir)
    )


def repeated_request_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with duplicate notices and the amount overcounted as a result."""
    return quality.find_duplicate_requests(read_log_orders(spark, data_dir))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay from order start to arrival per day, to determine when a day is complete."""
    return quality.profile_lateness(read_log_orders(spark, data_dir))


def landed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each distinct raw message in the landed values table and the log."""
    return quality.value_counts(
        LANDED_VALUES.read(spark, data_dir), TOPIC_LOG.read(spark, data_dir)
    )
