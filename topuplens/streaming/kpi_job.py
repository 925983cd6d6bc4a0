"""The main job: aggregate raw notices into running counters per day, hour, minute and province.

Each batch's counter increments, rejected records and offsets form one transaction. After any crash
the four grains remain consistent, and no batch is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topuplens.functions.numbers import MONEY_SUM
from topuplens.operators.counters import (
    COUNTER_KEY,
    check_prefix,
    counter_increments,
    from_entries,
    key_day,
    sum_counters,
    to_entries,
)
from topuplens.operators.digest import digested
from topuplens.operators.notices import RECHARGE_SERVICE
from topuplens.operators.scaling import repartition_if_few_splits
from topuplens.sinks.store import TableSlice, Store, Table, Transaction
from topuplens.sources.logs import BATCH_SECONDS, LogSource
from topuplens.sources.tables import COUNTER_STORE
from topuplens.streaming.consumer import OFFSET_ENTRIES, HashConsumer
from topuplens.streaming.cuts import NO_CHUNKING, BatchChunker
from topuplens.streaming.runner import StreamJob

KPI_GROUP = "kpi-main"
KPI_PREFIX = "kpi"

COUNTERS = Table(
    "counters",
    f"store_key string, field_name string, amount {MONEY_SUM}",
    date=key_day,
    combine=sum_counters,
)
# Entries from other deployments and applications, preserved as raw text.
OTHER_ENTRIES = Table("other_entries", COUNTER_STORE.schema)
QUARANTINE = Table(
    "quarantine",
    "topic string, partition_id bigint, msg_offset bigint, reason string, msg_value string",
)


def start_kpi_job(
    source: LogSource,
    store: Store,
    provinces: DataFrame,
    *,
    group: str = KPI_GROUP,
    prefix: str = KPI_PREFIX,
    interval_seconds: float = BATCH_SECONDS,
    service: str = RECHARGE_SERVICE,
    from_offsets: bool = False,
    cuts: BatchChunker = NO_CHUNKING,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamJob:
    """Aggregate the records that ``group`` has not yet consumed into the counters under ``prefix``.

    Just before a batch commits, ``publish`` receives the totals of the changed counters as
    key-value entries and, if that succeeds, the updated offsets. Entries are resent after a crash,
    so it should be idempotent: set the values rather than increment them.
    """
    check_prefix(prefix)
    consumer = HashConsumer(source, store, group)

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        with digested(repartition_if_few_splits(batch), service) as summary:
            # This write materializes the cache first; concurrent writes would each compute it.
            transaction.add(QUARANTINE, summary.rejects)
            increments = counter_increments(summary.sums, provinces, prefix)
            counters, offsets = consumer.commit(
                transaction, summary.ranges, {COUNTERS: increments}
            )
        if publish:
            publish(to_entries(_read_merged_rows(transaction, counters, COUNTER_KEY)))
            updated_offsets = _read_merged_rows(
                transaction, offsets, ["hash_key", "field_name"]
            )
            publish(updated_offsets.withColumnRenamed("hash_key", "store_key"))

    return consumer.start(write_batch, interval_seconds, from_offsets, cuts)


def _read_merged_rows(
    transaction: Transaction, added: TableSlice, join_keys: list[str]
) -> DataFrame:
    """Return the table's merged existing and new rows for the keys in ``added``."""
    return transaction.read(added.table, added.dates).join(
        added.read(), join_keys, "left_semi"
    )


def import_kpi_state(
    store: Store, entries: DataFrame, offset_hashes: DataFrame, prefix: str = KPI_PREFIX
) -> None:
    """Initialize a new store with the counter entries and offsets of a previous deployment."""
    has_prefix = col("store_key").startswith(f"{prefix}:")
    with store.transaction() as transaction:
        if COUNTERS.name in transaction.tables:
            raise ValueError(f"{store.root.path} already has counters")
        transaction.add_all(
            {
                COUNTERS: from_entries(entries.filter(has_prefix)),
                OTHER_ENTRIES: entries.filter(~has_prefix),
                OFFSET_ENTRIES: offset_hashes,
            }
        )


def read_counter_entries(
    store: Store, days: Collection[str] | None = None
) -> DataFrame:
    """Read the job's counters as entries, pruning partitions to ``days`` (``yyyyMMdd``) if set."""
    return to_entries(store.read(COUNTERS, days))


def export_entries(store: Store) -> DataFrame:
    """Return all key-value entries: the job's counters and all other imported entries."""
    return read_counter_entries(store).unionByName(store.read(OTHER_ENTRIES))
