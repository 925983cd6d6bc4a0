"""Recovery drills: inject failures around a job's commit, restart it, and run it to completion.

Run them against a scratch directory to verify that a cluster's file system provides the guarantees
the jobs rely on. A drill fails if a planned crash does not happen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topuplens.operators.offsets import PARTITION, unread
from topuplens.sinks.store import Store, Transaction
from topuplens.sources.logs import FileLog
from topuplens.streaming.consumer import Consumer, HashConsumer, TableConsumer
from topuplens.streaming.cuts import BatchChunker
from topuplens.streaming.kpi_job import KPI_GROUP, start_kpi_job
from topuplens.streaming.landing_job import LANDING_GROUP, start_landing_job
from topuplens.streaming.runner import StreamJob

# One commit before the crash, the one that crashes, and one after, even for a single file.
_THIRDS = BatchChunker(parts=3)
# A sample this large almost always contains two records from the same partition.
_FIRST_RECORDS = 1000


class InjectedFailure(Exception):
    """Raised by a drill to simulate a crash."""


class FaultInjectingStore(Store):
    """A store that fails just before a given commit (with all data written) or just after it."""

    def __init__(self, store: Store, version: int, *, after_commit: bool) -> None:
        super().__init__(store.root.spark, store.root.path)
        self._fatal_version = version
        self._after_commit = after_commit
        self.crashed = False

    def commit(self, transaction: Transaction) -> None:
        should_crash = transaction.version == self._fatal_version
        if self._after_commit or not should_crash:
            super().commit(transaction)
        if should_crash:
            self.crashed = True
            raise InjectedFailure(f"drill at commit {transaction.version}")

    def run(self, start: Callable[[Store], StreamJob]) -> None:
        """Run a job on this store until the injected crash, then verify the visible version."""
        try:
            start(self).drain()
        except StreamingQueryException:
            if not self.crashed:
                raise
        if not self.crashed:
            raise RuntimeError(f"the job ended before commit {self._fatal_version}")
        expected = (
            self._fatal_version if self._after_commit else self._fatal_version - 1
        )
        if self.snapshot().version != expected:
            raise RuntimeError(f"after the crash, readers don't see commit {expected}")


def kpi_drill(source: FileLog, store: Store, provinces: DataFrame) -> int:
    """Crash the KPI job just before its second commit, and again just after it.

    Spark runs that batch three times, but it is counted once. Returns the number of crashes.
    """

    def start(target: Store) -> StreamJob:
        return start_kpi_job(
            source, target, provinces, interval_seconds=0, cuts=_THIRDS
        )

    return _run_crash_drill(
        HashConsumer(source, store, KPI_GROUP), start, after_commit=[False, True]
    )


def landing_drill(source: FileLog, store: Store) -> int:
    """Crash the landing job's second transaction between writing rows and committing offsets.

    The restart resumes from the offsets of the first commit. Returns the number of crashes.
    """

    def start(target: Store) -> StreamJob:
        return start_landing_job(source, target, interval_seconds=0, cuts=_THIRDS)

    return _run_crash_drill(
        TableConsumer(source, store, LANDING_GROUP), start, after_commit=[False]
    )


def _run_crash_drill(
    consumer: Consumer, start: Callable[[Store], StreamJob], after_commit: list[bool]
) -> int:
    """Crash the job once per ``after_commit`` flag, then drain it and return the crash count.

    If the backlog is too small to chunk, crash at its only commit. If it is empty, don't crash.
    """
    store = consumer.store
    initial_snapshot = consumer.store.snapshot()
    backlog = unread(
        consumer.source.records(store.root.spark), consumer.positions(initial_snapshot)
    )
    crash_commit = _choose_crash_commit(backlog)
    crashes = after_commit if crash_commit else []
    for is_after in crashes:
        FaultInjectingStore(
            store, initial_snapshot.version + crash_commit, after_commit=is_after
        ).run(start)
    start(store).drain()
    return len(crashes)


def _choose_crash_commit(backlog: DataFrame) -> int:
    """Return 2 if any partition has multiple records, 0 if the backlog is empty, and 1 otherwise.

    The full backlog is counted only if a sample of its first records is inconclusive.
    """
    sample = backlog.select(*PARTITION).take(_FIRST_RECORDS)
    if len(set(sample)) < len(sample):
        return 2
    if len(sample) < _FIRST_RECORDS:
        return min(len(sample), 1)
    max_partition_size = (
        backlog.groupBy(*PARTITION).count().agg(F.max("count")).first()[0]
    )
    return min(max_partition_size, 2)
