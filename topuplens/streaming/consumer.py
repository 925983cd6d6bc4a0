"""Consumer groups whose offsets are committed in the same transaction as their outputs.

A group stores its offsets in a relational table (:class:`TableConsumer`) or in key-value hashes
(:class:`HashConsumer`). Rows of other groups are left unchanged.
"""

from __future__ import annotations

import logging
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
)

from topuplens.functions.numbers import offset_number, safe_divide
from topuplens.functions.times import floor_to_period
from topuplens.operators.offsets import (
    GROUP_PARTITION,
    PARTITION,
    POSITIONS_SCHEMA,
    committed_offsets,
    get_table_positions,
    offset_hash_columns,
    get_hash_positions,
    unread,
)
from topuplens.operators.scaling import skew_safe_join
from topuplens.sinks.store import TableSlice, Snapshot, Store, Table, Transaction
from topuplens.sources.logs import FileLog, LogSource
from topuplens.sources.tables import OFFSET_HASHES, STORED_OFFSETS
from topuplens.streaming.cuts import NO_CHUNKING, BatchChunker, BatchProgress
from topuplens.streaming.runner import BatchWriter, StreamJob, get_checkpoint_dir
from topuplens.workspace import Location, create_empty_df

logger = logging.getLogger(__name__)


def _max_offset_rows(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy(*GROUP_PARTITION).agg(
        F.max("next_offset").alias("next_offset")
    )


def _max_offset_entries(hashes: DataFrame) -> DataFrame:
    """Keep each field's highest offset. Invalid values sort lowest, so any commit replaces them."""
    max_entry = F.max(struct(offset_number(col("field_value")), "field_value"))
    return hashes.groupBy("hash_key", "field_name").agg(
        max_entry.field_value.alias("field_value")
    )


OFFSET_ROWS = Table(
    STORED_OFFSETS.name, STORED_OFFSETS.schema, combine=_max_offset_rows
)
OFFSET_ENTRIES = Table(
    OFFSET_HASHES.name, OFFSET_HASHES.schema, combine=_max_offset_entries
)
LEDGER = Table(
    "ledger",
    "commit_no bigint, group_id string, topic string, partition_id bigint, from_offset bigint, "
    "until_offset bigint, records bigint, batch_time timestamp, processing_ms bigint, "
    "stream_id string, batch_id bigint",
)


class _Checkpoint(NamedTuple):
    """A group's checkpoint for one source. ``files`` is its path if it may arrive out of order."""

    name: str
    address: str
    files: str | None
    first_commit: int


class Consumer(ABC):
    """Base class for a consumer group that reads from a source and writes to a store."""

    table: Table

    def __init__(self, source: LogSource, store: Store, group: str) -> None:
        self.source = source
        self.store = store
        self.group = group
        self._owner = f"{self.table.name}/{group}"
        self._batch: dict[str, object] = {}
        self._started = 0.0

    @abstractmethod
    def positions(self, snapshot: Snapshot) -> DataFrame:
        """Return the offsets the group resumes from, as of ``snapshot``."""

    @abstractmethod
    def _offset_rows(self, ranges: DataFrame) -> DataFrame:
        """Build the rows of ``table`` that commit the end offsets of ``ranges``."""

    def start(
        self,
        write_batch: BatchWriter,
        interval_seconds: float,
        from_offsets: bool = False,
        cuts: BatchChunker = NO_CHUNKING,
    ) -> StreamJob:
        """Start consuming. Each chunk of a batch is a transaction, which must call :meth:`commit`.

        The group resumes from the checkpoint of its last commit. When Spark replays a batch, only
        records beyond the offsets already committed for that batch are processed.

        If the source changed or ``from_offsets`` is set, a new checkpoint starts from the stored
        offsets. This fails if the previous source's files have unread records below those offsets.
        """
        checkpoint = self._checkpoint(from_offsets)
        staging_dir = self.store.root / "drafts"
        empty_positions = create_empty_df(
            staging_dir.spark, f"{POSITIONS_SCHEMA}, commits bigint"
        )

        def write_chunk(chunk: DataFrame) -> None:
            self._started = time.monotonic()
            with self.store.transaction() as transaction:
                transaction.checkpoints[self._owner] = checkpoint._asdict()
                write_batch(chunk, transaction)

        def process_batch(batch: DataFrame, stream_id: str, batch_id: int) -> None:
            # Only the first batch after a start can be a replay.
            if self._batch:
                committed_positions = empty_positions
            else:
                committed_positions = self._reached_in(stream_id, batch_id)
                batch = unread(batch, committed_positions)
            self._batch = {"stream_id": stream_id, "batch_id": batch_id}
            progress = BatchProgress(
                f"{stream_id}-{batch_id}", staging_dir, committed_positions
            )
            cuts.for_each_part(batch, write_chunk, staging_dir, progress)

        self._batch = {}
        stream = self.source.open(self._starting_positions(checkpoint))
        checkpoint_dir = get_checkpoint_dir(self.store, checkpoint.name) / "stream"
        return StreamJob(stream, checkpoint_dir.path, process_batch, interval_seconds)

    def commit(
        self,
        transaction: Transaction,
        ranges: DataFrame,
        outputs: Mapping[Table, DataFrame] | None = None,
    ) -> list[TableSlice]:
        """Write ``outputs``, advance the group's offsets past ``ranges``, and update the ledger.

        ``ranges`` is read twice, so it should be cached. Returns the slice written to each output
        table, followed by the slice written to the offset table.
        """
        written = transaction.add_all(
            {**(outputs or {}), self.table: self._offset_rows(ranges)}
        )
        metadata = self._batch | {
            "group_id": self.group,
            "commit_no": transaction.version,
            "processing_ms": round((time.monotonic() - self._started) * 1000),
        }
        entries = ranges.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        now = timestamp_micros(lit(time.time_ns() // 1000))
        transaction.add(LEDGER, entries.withColumn("batch_time", now))
        if logger.isEnabledFor(logging.INFO):
            for row in ranges.select(
                *PARTITION, "from_offset", "until_offset"
            ).collect():
                logger.info("%s read %s/%d from offset %d until %d", self.group, *row)
        return written

    def _checkpoint(self, from_offsets: bool) -> _Checkpoint:
        """Return the latest checkpoint or a new one. Older ones have no record of later reads."""
        snapshot = self.store.snapshot()
        if self._owner in snapshot.checkpoints:
            latest = _Checkpoint(**snapshot.checkpoints[self._owner])
            if latest.address == self.source.address and not from_offsets:
                return latest
            if self._has_gaps(latest, snapshot):
                raise ValueError(
                    f"{latest.files} has unread records below the offsets of {self.group}; "
                    "read it to its end first"
                )
        files = None if self.source.in_offset_order else self.source.path
        return _Checkpoint(
            uuid.uuid4().hex, self.source.address, files, snapshot.version + 1
        )

    def _has_gaps(self, checkpoint: _Checkpoint, snapshot: Snapshot) -> bool:
        """Return whether the checkpoint's source files have unread records below stored offsets."""
        spark = self.store.root.spark
        if not (checkpoint.files and Location(spark, checkpoint.files).exists()):
            return False
        expected = unread(
            FileLog(checkpoint.files).records(spark),
            self._starting_positions(checkpoint),
        )
        with_positions = skew_safe_join(
            expected, self.positions(snapshot), PARTITION, ["msg_offset"]
        )
        expected_counts = (
            with_positions.filter("msg_offset < next_offset")
            .groupBy(*PARTITION)
            .count()
        )
        consumed_counts = (
            snapshot.read(LEDGER)
            .filter(
                (col("group_id") == self.group)
                & (col("commit_no") >= checkpoint.first_commit)
            )
            .groupBy(*PARTITION)
            .agg(F.sum("records").alias("records"))
        )
        return (
            not expected_counts.join(consumed_counts, PARTITION)
            .filter("count > records")
            .isEmpty()
        )

    def _starting_positions(self, checkpoint: _Checkpoint) -> DataFrame:
        """Return the group's positions as of the checkpoint's first start.

        They are saved with the checkpoint because files may arrive out of offset order. Filtering
        by later commits would drop the records of a late file after a restart.
        """
        positions_dir = get_checkpoint_dir(self.store, checkpoint.name) / "positions"
        if not positions_dir.exists():
            self.positions(self.store.snapshot()).write.parquet(positions_dir.path)
        return positions_dir.spark.read.schema(POSITIONS_SCHEMA).parquet(
            positions_dir.path
        )

    def _reached_in(self, stream_id: str, batch_id: int) -> DataFrame:
        """Return each partition's next offset and number of committed chunks for a batch."""
        return (
            self.store.read(LEDGER)
            .filter((col("stream_id") == stream_id) & (col("batch_id") == batch_id))
            .groupBy(*PARTITION)
            .agg(
                F.max("until_offset").alias("next_offset"), count("*").alias("commits")
            )
        )


class TableConsumer(Consumer):
    """Stores offsets as rows of ``group_id``, ``topic``, ``partition_id`` and ``next_offset``."""

    table = OFFSET_ROWS

    def positions(self, snapshot: Snapshot) -> DataFrame:
        return get_table_positions(snapshot.read(self.table), self.group)

    def _offset_rows(self, ranges: DataFrame) -> DataFrame:
        return committed_offsets(ranges, self.group)


class HashConsumer(Consumer):
    """Stores offsets as hashes named ``TOPIC-GROUP``, with one field per partition."""

    table = OFFSET_ENTRIES

    def positions(self, snapshot: Snapshot) -> DataFrame:
        return get_hash_positions(snapshot.read(self.table), self.group)

    def _offset_rows(self, ranges: DataFrame) -> DataFrame:
        value = col("until_offset").cast("string").alias("field_value")
        return ranges.select(*offset_hash_columns(self.group), value)


def batch_health(store: Store, log: DataFrame | None = None) -> DataFrame:
    """Return each commit's offset range per partition, with its record count and throughput.

    If the source ``log`` is given, also include consumer lag: the number of offsets beyond the
    group's position that had arrived by the commit time, at one-second resolution.
    """
    commit_window = Window.partitionBy("commit_no")
    entries = store.read(LEDGER).drop("stream_id")
    if log is not None:
        total_lag = F.sum("backlog_offsets").over(commit_window)
        entries = _with_consumer_lag(entries, log).withColumn(
            "batch_backlog", total_lag
        )
    with_counts = entries.withColumn(
        "batch_records", F.sum("records").over(commit_window)
    )
    return with_counts.withColumn(
        "records_per_second", safe_divide("batch_records", "processing_ms") * 1000
    )


def _with_consumer_lag(entries: DataFrame, log: DataFrame) -> DataFrame:
    """Add each commit's lag, using a running maximum of the partition's per-second end offsets."""
    arrival_second = floor_to_period("broker_time", 1).alias("batch_time")
    end_offsets = log.groupBy(*PARTITION, arrival_second).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )
    running_window = Window.partitionBy(*PARTITION).orderBy("batch_time")
    committed_offset = F.max("until_offset").over(
        Window.partitionBy(*GROUP_PARTITION).orderBy("commit_no")
    )
    return (
        entries.unionByName(end_offsets, allowMissingColumns=True)
        .withColumn(
            "end_offset",
            F.max(greatest("end_offset", "until_offset")).over(running_window),
        )
        .filter(isnotnull("commit_no"))
        .withColumn("backlog_offsets", col("end_offset") - committed_offset)
    )
