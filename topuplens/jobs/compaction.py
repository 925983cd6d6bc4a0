"""Compact the per-batch folders of a store to reduce the merge work done on read.

A compacted folder holds the same rows as the folders it replaces and is published by a single
rename. It needs no commit, so compaction is safe while a job is writing to the store.
"""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from operator import attrgetter

from pyspark.sql.types import StructType

from topuplens.functions.times import HOUR, MINUTE
from topuplens.jobs.restatement import DAY_TOTALS, MERGED_OFFSETS
from topuplens.sinks.store import PartitionFolder, TableSlice, Snapshot, Store, Table
from topuplens.streaming import (
    activity,
    boards,
    confirmations,
    consumer,
    deduplication,
    kpi_job,
    landing_job,
    order_status,
)
from topuplens.workspace import ManagedDirectory, ManagedPath

logger = logging.getLogger(__name__)

# Merge-on-read tables.
UPSERTED_TABLES = (
    kpi_job.COUNTERS,
    consumer.OFFSET_ENTRIES,
    consumer.OFFSET_ROWS,
    boards.SCORES,
    boards.RATE_WINDOWS,
    confirmations.UNCONFIRMED_PAYMENTS,
    deduplication.DISTINCT_HOURS,
    activity.PAYER_SESSIONS,
    activity.PROVINCE_ACTIVITY,
    order_status.ORDER_STATUS,
    DAY_TOTALS,
    MERGED_OFFSETS,
)
APPENDED_TABLES = (
    consumer.LEDGER,
    kpi_job.QUARANTINE,
    landing_job.VALUES,
    confirmations.CONFIRMATION_INTERVALS,
)
MERGE_AT = 16
SMALL_FOLDER_BYTES = 128 * 1024**2


def compact(store: Store, dates: Collection[str] | None = None) -> None:
    """Compact each date partition (``yyyyMMdd``) of the upserted tables into a single folder."""
    for partition in _iter_date_partitions(store, UPSERTED_TABLES, dates):
        if len(partition.folders) > 1:
            _compact_folders(partition)


def find_unused_paths(store: Store) -> list[str]:
    """Return the paths orphaned by crashed attempts or superseded by later folders and commits.

    These paths may be deleted once no job is writing and no reader holds an older snapshot.
    """
    snapshot = store.snapshot()
    internal_dirs = [store.root / "commits", store.root / "drafts"]
    paths = {
        (parent / name).path for parent in internal_dirs for name in parent.names()
    }
    paths.discard(store.commit_file(snapshot.version).path)
    return sorted(paths | _find_unused_folders(snapshot).keys())


class StoreMaintenance:
    """Compacts and cleans up a store while a stream writes to it, outside the stream's batches.

    Only folders created by this run are deleted, once they have been unused for ``keep_seconds``.
    Readers must finish with a snapshot within that retention period.
    """

    def __init__(
        self,
        store: Store,
        tables: Sequence[Table] = UPSERTED_TABLES + APPENDED_TABLES,
        keep_seconds: float = HOUR,
    ) -> None:
        self._store = store
        self._tables = tables
        self._keep_seconds = keep_seconds
        self._merged: set[str] = set()
        self._unused_since: dict[str, float] = {}

    @contextmanager
    def in_background(self, every_seconds: float = MINUTE) -> Iterator[None]:
        """Run periodically during the ``with`` block. Failures are logged and retried."""
        stop_event = threading.Event()

        def run_periodically() -> None:
            while not stop_event.wait(every_seconds):
                try:
                    self.run()
                except Exception:
                    logger.exception("could not tidy %s", self._store.root.path)

        thread = threading.Thread(target=run_periodically)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    def run(self) -> None:
        for partition in _iter_date_partitions(self._store, self._tables):
            if (
                len(partition.folders) >= MERGE_AT
                and len((tier := _select_compaction_tier(partition)).folders) > 1
            ):
                self._merged.add(_compact_folders(tier))
        now = time.monotonic()
        previously_unused = self._unused_since
        self._unused_since = {
            path: previously_unused.get(path, now) for path in self._superseded()
        }
        for path, since in self._unused_since.items():
            if now - since >= self._keep_seconds:
                ManagedPath(self._store.root.spark, path).remove()
                self._merged.discard(path)

    def _superseded(self) -> Iterator[str]:
        """Yield the paths of this run's unused folders, excluding those of the in-flight batch."""
        snapshot = self._store.snapshot()
        for path, folder in _find_unused_folders(snapshot).items():
            is_owned = (
                path in self._merged
                if folder.merge
                else folder.run in self._store.own_runs
            )
            if is_owned and folder.last <= snapshot.runs.get(folder.run, 0):
                yield path


def _find_unused_folders(snapshot: Snapshot) -> dict[str, PartitionFolder]:
    unused = {}
    for table in snapshot.tables:
        table_dir = snapshot.root / table
        for date in table_dir.names():
            stored = {
                PartitionFolder.named(date, name) for name in (table_dir / date).names()
            }
            for folder in stored - set(snapshot.folders(table, date)):
                unused[(table_dir / folder.path).path] = folder
    return unused


def _iter_date_partitions(
    store: Store, tables: Sequence[Table], dates: Collection[str] | None = None
) -> Iterator[TableSlice]:
    snapshot = store.snapshot()
    for table in tables:
        for _, folders in groupby(
            snapshot.portion(table, dates).folders, attrgetter("date")
        ):
            yield TableSlice(store.root, table, list(folders))


def _select_compaction_tier(partition: TableSlice) -> TableSlice:
    """Select the trailing small folders, from the oldest no larger than all newer ones combined.

    A row's folder therefore doubles in size with each compaction, which limits write amplification.
    """
    newer_bytes = n_selected = 0
    for n_seen, folder in enumerate(reversed(partition.folders), 1):
        size = partition.location(folder).size()
        if size >= SMALL_FOLDER_BYTES:
            break
        if size <= newer_bytes:
            n_selected = n_seen
        newer_bytes += size
    return TableSlice(
        partition.root,
        partition.table,
        partition.folders[len(partition.folders) - n_selected :],
    )


def _compact_folders(table_slice: TableSlice) -> str:
    """Rewrite consecutive folders of a date partition as one folder and return its path."""
    staging_dir = ManagedDirectory(table_slice.root / "drafts", table_slice.table.name)
    df = table_slice.read().to(StructType.fromDDL(table_slice.table.schema))
    df.hint("rebalance").write.parquet(staging_dir.path)
    oldest = table_slice.folders[0]
    newest = table_slice.folders[-1]
    target_dir = table_slice.location(
        newest._replace(first=oldest.first, merge=uuid.uuid4().hex)
    )
    staging_dir.move_to(target_dir)
    return target_dir.path
