"""Maintain one current status row per recharge request. Later notices supersede earlier results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topuplens.functions.numbers import MONEY
from topuplens.operators.notices import extract_archive_orders, extract_log_orders
from topuplens.operators.outcomes import current_status, status_updates
from topuplens.operators.scaling import repartition_if_few_splits
from topuplens.sinks.store import Store, Table, Transaction, partition_by_day_prefix
from topuplens.sources.logs import BATCH_SECONDS
from topuplens.streaming.runner import StreamJob, start_transactional_stream

ORDER_STATUS = Table(
    "order_status",
    f"request_id string, success int, money {MONEY}, times_ms bigint, province_code string, "
    "notices bigint, first_seen timestamp, last_seen timestamp",
    date=partition_by_day_prefix("request_id"),
    combine=current_status,
)


def bootstrap_order_status(store: Store, notices: DataFrame) -> None:
    """Initialize the table from archived requests if it does not exist yet."""
    if ORDER_STATUS.name not in store.snapshot().tables:
        with store.transaction() as transaction:
            transaction.add(
                ORDER_STATUS, status_updates(extract_archive_orders(notices))
            )


def start_status_updates(
    records: DataFrame, store: Store, interval_seconds: float = BATCH_SECONDS
) -> StreamJob:
    """Start a stream that upserts each batch's requests into ``ORDER_STATUS``."""

    def write_batch(batch: DataFrame, transaction: Transaction) -> None:
        transaction.add(
            ORDER_STATUS,
            status_updates(extract_log_orders(repartition_if_few_splits(batch))),
        )

    return start_transactional_stream(
        store, ORDER_STATUS.name, records, write_batch, interval_seconds
    )
