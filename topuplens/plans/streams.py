"""Streaming job plans. Each processes all available input and returns the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topuplens.functions.numbers import MONEY_SUM
from topuplens.operators.counters import grain_sums
from topuplens.operators.offsets import PARTITION, offset_hash_columns
from topuplens.plans.inputs import create_temp_store
from topuplens.sinks.store import Store
from topuplens.sources.logs import FileLog
from topuplens.sources.tables import (
    COUNTER_STORE,
    LANDED_VALUES,
    OFFSET_HASHES,
    PAYMENT_NOTICES,
    PROVINCES,
    RECHARGE_NOTICES,
    STORED_OFFSETS,
    TOPIC_LOG,
)
from topuplens.streaming import (
    activity,
    boards,
    confirmations,
    consumer,
    deduplication,
    drills,
    kpi_job,
    landing_job,
    service_split,
)
from topuplens.streaming.cuts import NO_CHUNKING, BatchChunker
from topuplens.workspace import create_work_dir

NOTICES_TOPIC = "notices"
SUBSCRIBER_GROUP = "notices-loader"
# Commit large batches in chunks so that progress is visible during processing.
_HEALTH_CUTS = BatchChunker(parts=3)


def _create_log_source(data_dir: str) -> FileLog:
    return FileLog(TOPIC_LOG.path(data_dir))


def _run_kpi_job(
    spark: SparkSession, data_dir: str, store: Store, cuts: BatchChunker = NO_CHUNKING
) -> None:
    provinces = PROVINCES.read(spark, data_dir)
    kpi_job.start_kpi_job(
        _create_log_source(data_dir), store, provinces, interval_seconds=0, cuts=cuts
    ).drain()


def recharge_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job on an empty store and return its counters in the dashboard layout."""
    store = create_temp_store(spark, "kpi")
    _run_kpi_job(spark, data_dir, store)
    return store.read(kpi_job.COUNTERS)


def recharge_kpi_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the KPI job from stored state and return its updated counters and offsets."""
    store = create_temp_store(spark, "kpi-resume")
    kpi_job.import_kpi_state(
        store, COUNTER_STORE.read(spark, data_dir), OFFSET_HASHES.read(spark, data_dir)
    )
    _run_kpi_job(spark, data_dir, store)

    partitions = TOPIC_LOG.read(spark, data_dir).select(*PARTITION).distinct()
    offset_keys = partitions.select(*offset_hash_columns(kpi_job.KPI_GROUP))
    snapshot = store.snapshot()
    offsets = snapshot.read(consumer.OFFSET_ENTRIES).join(
        offset_keys, offset_keys.columns
    )
    return snapshot.read(kpi_job.COUNTERS).union(
        offsets.select(*offset_keys.columns, col("field_value").try_cast(MONEY_SUM))
    )


def recharge_kpi_crash_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the KPI job twice, then sum its counters by day and grain."""
    store = create_temp_store(spark, "kpi-drill")
    drills.kpi_drill(
        _create_log_source(data_dir), store, PROVINCES.read(spark, data_dir)
    )
    return grain_sums(store.read(kpi_job.COUNTERS))


def stream_batch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset ranges, row count, processing time and backlog for each KPI job commit."""
    store = create_temp_store(spark, "kpi-health")
    _run_kpi_job(spark, data_dir, store, _HEALTH_CUTS)
    return consumer.batch_health(store, TOPIC_LOG.read(spark, data_dir))


def raw_value_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each unread message to the landing table exactly once and return the table."""
    store = create_temp_store(spark, "landing")
    landing_job.import_landing_state(
        store, STORED_OFFSETS.read(spark, data_dir), LANDED_VALUES.read(spark, data_dir)
    )
    landing_job.start_landing_job(
        _create_log_source(data_dir), store, interval_seconds=0
    ).drain()
    return landing_job.landed_values(store)


def raw_value_landing_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the landing job to show that rows and offsets are committed atomically."""
    store = create_temp_store(spark, "landing-drill")
    landing_job.import_landing_state(store, STORED_OFFSETS.read(spark, data_dir))
    initial_snapshot = store.snapshot()
    drills.landing_drill(_create_log_source(data_dir), store)
    return landing_job.build_landing_report(initial_snapshot, store.snapshot())


def topic_subscription_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe a new group to a topic by name and ingest it with a per-partition rate limit."""
    store = create_temp_store(spark, "subscription")
    landing_job.subscribe(
        _create_log_source(data_dir),
        store,
        NOTICES_TOPIC,
        SUBSCRIBER_GROUP,
        interval_seconds=0,
    ).drain()
    return landing_job.build_subscription_report(
        store.snapshot(), SUBSCRIBER_GROUP
    ).drop("topic")


def stream_province_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's top ten provinces by successful recharges from the stream."""
    store = create_temp_store(spark, "leaderboard")
    records = TOPIC_LOG.stream(spark, data_dir)
    provinces = PROVINCES.read(spark, data_dir)
    boards.start_leaderboard(records, store, provinces, interval_seconds=0).drain()
    return store.read(boards.LEADERBOARD)


def stream_deduplicated_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs from the stream, deduplicating redelivered messages."""
    store = create_temp_store(spark, "deduplicated")
    records = TOPIC_LOG.stream(spark, data_dir)
    deduplication.start_deduplicated_kpi(records, store, interval_seconds=0).drain()
    return store.read(deduplication.DISTINCT_HOURS)


def stream_success_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's success rate over sliding 15-minute windows and flag low rates."""
    store = create_temp_store(spark, "rate-alerts")
    boards.start_rate_alerts(
        TOPIC_LOG.stream(spark, data_dir), store, interval_seconds=0
    ).drain()
    return store.read(boards.RATE_WINDOWS)


def stream_payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each payer's recharge attempts to identify bursts of retries."""
    store = create_temp_store(spark, "sessions")
    records = TOPIC_LOG.stream(spark, data_dir)
    activity.start_payer_sessions(records, store, interval_seconds=0).drain()
    return activity.payer_sessions(store)


def stream_silent_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inactivity gaps longer than 30 minutes in each province's feed."""
    store = create_temp_store(spark, "silences")
    records = TOPIC_LOG.stream(spark, data_dir)
    provinces = PROVINCES.read(spark, data_dir)
    activity.start_silence_watch(records, store, provinces, interval_seconds=0).drain()
    return store.read(activity.INACTIVITY_GAPS)


def stream_unconfirmed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with no matching successful recharge within ten minutes."""
    store = create_temp_store(spark, "payments")
    payments = PAYMENT_NOTICES.stream(spark, data_dir)
    recharges = RECHARGE_NOTICES.stream(spark, data_dir)
    confirmations.start_payment_watch(
        payments, recharges, store, interval_seconds=0
    ).drain()
    return store.read(confirmations.UNCONFIRMED_PAYMENTS)


def service_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by service and date, and return the size of each partition."""
    output_dir = create_work_dir(spark, "service-logs").path
    service_split.start_service_split(
        TOPIC_LOG.stream(spark, data_dir), output_dir
    ).awaitTermination()
    return service_split.get_split_sizes(spark, output_dir)
