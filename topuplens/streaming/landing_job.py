"""The landing job: append every raw message to a value table exactly once.

New rows and their offsets form one transaction, so readers see both or neither. The target is a
store of Parquet tables or a SQL database.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from topuplens.operators.offsets import (
    PARTITION,
    get_table_positions,
    offset_ranges,
    value_bytes,
)
from topuplens.sinks.relational import Database
from topuplens.sinks.store import Snapshot, Store, Table, Transaction
from topuplens.sources.logs import (
    BATCH_SECONDS,
    RECORDS_PER_SECOND_AND_PARTITION,
    LogSource,
)
from topuplens.sources.tables import LANDED_VALUES
from topuplens.streaming.consumer import LEDGER, OFFSET_ROWS, TableConsumer
from topuplens.streaming.cuts import NO_CHUNKING, BatchChunker
from topuplens.streaming.runner import StreamJob
from topuplens.workspace import cached, create_work_dir

LANDING_GROUP = "raw-loader"
RECORDS_PER_COMMIT = RECORDS_PER_SECOND_AND_PARTITION * BATCH_SECONDS

# Each row also records its source topic, partition and offset, unless it was imported.
VALUES = Table(
    LANDED_VALUES.name,
    f"{LANDED_VALUES.schema}, topic string, partition_id bigint, msg_offset bigint",
)


def start_landing_job(
    source: LogSource,
    store: Store,
    *,
    group: str = LANDING_GROUP,
    interval_seconds: float = BATCH_SECONDS,
    from_offsets: bool = False,
    cuts: BatchChunker = NO_CHUNKING,
) -> StreamJob:
    """Land each record that ``group`` has not yet consumed as ``(msg_value, 1)``, with no shuffle.

    The source limits the total batch size, and ``cuts`` limits each partition's records per commit.
    """
    consumer = TableConsumer(source, store, group)

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        landed = transaction.add(VALUES, batch.withColumn("n", lit(1)))
        with cached(offset_ranges(landed.read())) as ranges:
            consumer.commit(transaction, ranges)

    return consumer.start(write_batch, interval_seconds, from_offsets, cuts)


def subscribe(
    source: LogSource,
    store: Store,
    topic: str,
    group: str,
    records_per_commit: int = RECORDS_PER_COMMIT,
    interval_seconds: float = BATCH_SECONDS,
) -> StreamJob:
    """Land a topic's current and future partitions, with a per-partition limit on commit size."""
    return start_landing_job(
        replace(source, topics=[topic]),
        store,
        group=group,
        interval_seconds=interval_seconds,
        cuts=BatchChunker(max_offsets=records_per_commit),
    )


def start_database_landing(
    spark: SparkSession,
    source: LogSource,
    database: Database,
    *,
    group: str = LANDING_GROUP,
    interval_seconds: float = BATCH_SECONDS,
    records_per_commit: int = RECORDS_PER_COMMIT,
) -> StreamJob:
    """Land the unread records in a SQL database. Its offsets are all that a restart needs.

    A task gets at most ``records_per_commit`` records of a partition at a time.
    """
    if not source.in_offset_order:
        raise ValueError(
            "landing in a database needs a source that delivers in offset order"
        )
    cuts = BatchChunker(max_offsets=records_per_commit)
    write_chunk = partial(database.land, group=group)
    return StreamJob(
        source.open(database.positions(spark, group)),
        create_work_dir(spark, "database-landing").path,
        lambda batch, _stream_id, _batch_id: cuts.for_each_part(batch, write_chunk),
        interval_seconds,
    )


def import_landing_state(
    store: Store, offsets: DataFrame, values: DataFrame | None = None
) -> None:
    """Initialize a new store with a previous deployment's offsets and, optionally, its values."""
    with store.transaction() as transaction:
        if OFFSET_ROWS.name in transaction.tables:
            raise ValueError(f"{store.root.path} already has offsets")
        transaction.replace(OFFSET_ROWS, offsets)
        if values is not None:
            transaction.replace(VALUES, values)


def landed_values(store: Store) -> DataFrame:
    """Return the committed rows of the value table."""
    return store.read(VALUES).select("msg_value", "n")


def build_landing_report(
    before: Snapshot, after: Snapshot, group: str = LANDING_GROUP
) -> DataFrame:
    """Report the group's offset in both snapshots and landed totals in ``after``, per partition."""
    start_positions = get_table_positions(before.read(OFFSET_ROWS), group)
    landed_stats = (
        after.read(VALUES)
        .filter(isnotnull("topic"))
        .groupBy(*PARTITION)
        .agg(count("*").alias("rows_landed"), value_bytes())
    )
    return (
        get_table_positions(after.read(OFFSET_ROWS), group)
        .join(landed_stats, PARTITION, "full")
        .join(
            start_positions.withColumnRenamed("next_offset", "start_offset"),
            PARTITION,
            "left",
        )
        .fillna(0, ["rows_landed", "value_bytes"])
        .select(*PARTITION, "start_offset", "rows_landed", "value_bytes", "next_offset")
    )


def build_subscription_report(snapshot: Snapshot, group: str) -> DataFrame:
    """Report row totals, offsets and commit statistics for each partition a group has landed."""
    landed_stats = (
        snapshot.read(VALUES)
        .groupBy(*PARTITION)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            count("*").alias("records"),
            value_bytes(),
        )
    )
    commit_stats = (
        snapshot.read(LEDGER)
        .filter(col("group_id") == group)
        .groupBy(*PARTITION)
        .agg(count("*").alias("commits"), F.max("records").alias("largest_commit"))
    )
    metrics = (
        "first_offset",
        "next_offset",
        "records",
        "value_bytes",
        "commits",
        "largest_commit",
    )
    positions = get_table_positions(snapshot.read(OFFSET_ROWS), group)
    return (
        landed_stats.join(positions, PARTITION)
        .join(commit_stats, PARTITION)
        .select(*PARTITION, *metrics)
    )
