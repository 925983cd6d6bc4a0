"""Reports on log partitions and consumer group offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topuplens.jobs.offset_commits import upsert_offset_commits
from topuplens.operators import capacity, coverage, delays, offsets
from topuplens.plans.inputs import read_log_orders, create_temp_store
from topuplens.sources.logs import BATCH_SECONDS, RECORDS_PER_SECOND_AND_PARTITION
from topuplens.sources.tables import (
    BATCH_RANGES,
    OFFSET_HASHES,
    STORED_OFFSETS,
    TOPIC_LOG,
)
from topuplens.streaming.consumer import OFFSET_ROWS
from topuplens.streaming.kpi_job import KPI_GROUP
from topuplens.streaming.landing_job import LANDING_GROUP


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset range per partition for each 2-second batch."""
    return offsets.ranges_by_batch(TOPIC_LOG.read(spark, data_dir), BATCH_SECONDS)


def partition_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's volume, peak rate, missing offsets and most frequent key."""
    return capacity.compute_partition_load(TOPIC_LOG.read(spark, data_dir))


def resume_offsets_from_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all groups' offsets from the key-value store and validate them against the log."""
    return offsets.validate_hash_offsets(
        OFFSET_HASHES.read(spark, data_dir), TOPIC_LOG.read(spark, data_dir)
    )


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag per group and partition, in offsets, records and time."""
    return capacity.compute_consumer_lag(
        STORED_OFFSETS.read(spark, data_dir), TOPIC_LOG.read(spark, data_dir)
    )


def consumer_starting_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute starting and expired offsets per partition for the KPI and landing jobs."""
    log = TOPIC_LOG.read(spark, data_dir)
    kpi_positions = offsets.get_hash_positions(
        OFFSET_HASHES.read(spark, data_dir), KPI_GROUP
    )
    landing_positions = offsets.get_table_positions(
        STORED_OFFSETS.read(spark, data_dir), LANDING_GROUP
    )

    def get_starting_offsets(group_id: str, positions: DataFrame) -> DataFrame:
        return offsets.compute_starting_offsets(log, positions).select(
            lit(group_id).alias("group_id"), "*"
        )

    return get_starting_offsets(KPI_GROUP, kpi_positions).unionByName(
        get_starting_offsets(LANDING_GROUP, landing_positions)
    )


def consumer_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly batch counts and sizes per consumer group, for tuning rate limits."""
    return capacity.compute_consumer_throughput(BATCH_RANGES.read(spark, data_dir))


def log_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each partition all groups have consumed and which group is slowest."""
    return capacity.plan_retention(
        STORED_OFFSETS.read(spark, data_dir),
        OFFSET_HASHES.read(spark, data_dir),
        TOPIC_LOG.read(spark, data_dir),
        read_all=(KPI_GROUP, LANDING_GROUP),
    )


def day_replay_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset range per partition needed to replay each day, including late orders."""
    ranges = offsets.offset_ranges(read_log_orders(spark, data_dir), "day")
    return ranges.withColumnRenamed("records", "orders")


def catch_up_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landing job's backlog into batches within its rate limit."""
    positions = offsets.get_table_positions(
        STORED_OFFSETS.read(spark, data_dir), LANDING_GROUP
    )
    limit = RECORDS_PER_SECOND_AND_PARTITION * BATCH_SECONDS
    return offsets.plan_catch_up_batches(
        TOPIC_LOG.read(spark, data_dir), positions, limit
    )


def offset_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that a consumer group skipped or processed more than once."""
    return coverage.find_gaps_and_overlaps(BATCH_RANGES.read(spark, data_dir))


def replay_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how replayed and skipped records would affect each group's daily counters."""
    log = TOPIC_LOG.read(spark, data_dir)
    ranges = BATCH_RANGES.read(spark, data_dir)
    return coverage.compute_replay_impact(read_log_orders(spark, data_dir), log, ranges)


def consumer_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from record arrival to first processing, per group and hour."""
    log = TOPIC_LOG.read(spark, data_dir)
    ranges = BATCH_RANGES.read(spark, data_dir)
    return delays.compute_processing_delays(
        log, ranges, on_time_ms=BATCH_SECONDS * 1000
    )


def offset_commit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert processed batch offsets into a copy of the offset table and report the changes."""
    store = create_temp_store(spark, "offsets")
    with store.transaction() as transaction:
        transaction.replace(OFFSET_ROWS, STORED_OFFSETS.read(spark, data_dir))
    return upsert_offset_commits(store, BATCH_RANGES.read(spark, data_dir))
