"""Streaming hourly KPIs over deduplicated messages, however far apart the duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, sha2, unhex

from topuplens.functions.numbers import MONEY_SUM
from topuplens.operators.kpi import aggregate_measures
from topuplens.operators.notices import extract_log_orders
from topuplens.sinks.store import Store, Table, Transaction, partition_by_day_prefix
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.streaming.runner import StreamJob, start_transactional_stream
from topuplens.workspace import settings_unless_set

DISTINCT_HOURS = Table(
    "distinct_hours",
    f"day string, hour string, total bigint, success bigint, money {MONEY_SUM}",
    date=partition_by_day_prefix("day"),
    combine=lambda orders: aggregate_measures(orders, "day", "hour"),
)

# Digests never expire, so store them in RocksDB rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate a stream of orders, emitting each message in the first batch that contains it.

    Spark's state store tracks messages by SHA-256 digest. This uses an aggregation instead of
    ``dropDuplicates`` so that partial aggregation removes duplicates before the shuffle. In a
    stream, ``current_timestamp`` is the batch timestamp.
    """
    digest = unhex(sha2("msg_value", 256))
    return (
        orders.withColumns({"digest": digest, "batch_time": current_timestamp()})
        .groupBy("digest", "day", "hour", "success", "money")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("day", "hour", lit(1).alias("total"), "success", "money")
    )


def start_deduplicated_kpi(
    records: DataFrame, store: Store, interval_seconds: float = BATCH_SECONDS
) -> StreamJob:
    """Incrementally update ``DISTINCT_HOURS``. A batch's cost depends only on its own size."""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        transaction.add(DISTINCT_HOURS, batch)

    spark = records.sparkSession
    stream = deduplicate_orders(extract_log_orders(records))
    with settings_unless_set(
        spark, _ROCKSDB_STATE_CONF | _get_state_partition_conf(spark)
    ):
        return start_transactional_stream(
            store,
            DISTINCT_HOURS.name,
            stream,
            write_batch,
            interval_seconds,
            stateful=True,
        )


def _get_state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for one state partition per core, unless dynamic allocation is enabled."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return {}
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
