"""Apply a log of processed batch ranges to a store's offset table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topuplens.operators.offsets import offset_changes
from topuplens.sinks.store import Store, Table
from topuplens.streaming.consumer import OFFSET_ROWS

OFFSET_CHANGES = Table(
    "offset_changes",
    "group_id string, topic string, partition_id bigint, next_offset bigint, "
    "previous_offset bigint, committed_at timestamp, change string",
)


def upsert_offset_commits(store: Store, offset_ranges: DataFrame) -> DataFrame:
    """Upsert the latest committed offset for each key and return the stored change report."""
    with store.transaction() as transaction:
        transaction.replace(
            OFFSET_CHANGES, offset_changes(transaction.read(OFFSET_ROWS), offset_ranges)
        )
        transaction.replace(OFFSET_ROWS, transaction.read(OFFSET_CHANGES))
    return store.read(OFFSET_CHANGES)
