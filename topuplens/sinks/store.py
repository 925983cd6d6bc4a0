"""Parquet tables with atomic multi-table commits.

A job's outputs and offsets must be committed atomically, which plain Parquet doesn't support. Each
write therefore gets a sequence number and new folders, named after that number and the writer's
run ID. A commit file, written last, records the highest committed sequence number of each run::

    ROOT/commits/0000000007.json
    ROOT/TABLE/20240227/FIRST-LAST-RUN/*.parquet

Commit cost is thus independent of data size, and output from a crashed attempt is never visible.
A store supports one writing application at a time and any number of readers.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import Counter, deque
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring, when
from pyspark.sql.types import StructType

from topuplens.functions.times import format_day, to_utc_date
from topuplens.workspace import Location, ManagedDirectory, ManagedPath, create_empty_df

UNDATED = "undated"
# A reader needs a commit file only between listing and opening it.
RETAINED_COMMITS = 20

_DAY_PATTERN = r"^(19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z"
_COMMITTED_FIELDS = ("runs", "tables", "batches", "checkpoints")
# The commit file tracks completed writes, so per-folder _SUCCESS markers are unnecessary.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def partition_by_day_prefix(text_col: str) -> Callable[[], Column]:
    """Partition a table by the ``yyyyMMdd`` prefix of a string column."""
    return lambda: substring(text_col, 1, 8)


def partition_by_utc_date(timestamp_col: str) -> Callable[[], Column]:
    """Partition a table by the UTC date of a timestamp column."""
    return lambda: format_day(to_utc_date(timestamp_col))


@dataclass(frozen=True)
class Table:
    """The definition of a table in a store.

    ``date`` returns the ``yyyyMMdd`` partition expression; without it, rows are written
    unpartitioned, with no shuffle. ``combine`` merges rows with the same key, turning appends into
    upserts. It must not depend on row order or batch boundaries, and a key must not span date
    partitions.
    """

    name: str
    schema: str
    date: Callable[[], Column] | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None

    def folder_date(self) -> Column:
        """Return a row's date partition. Invalid dates share one to bound the partition count."""
        day = self.date()
        return when(day.rlike(_DAY_PATTERN), day).otherwise(UNDATED)

    def dates_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition dates of ``df``, bounded by the number of valid days."""
        return {date for (date,) in df.select(self.folder_date()).distinct().collect()}


class PartitionFolder(NamedTuple):
    """A folder covering writes ``first`` through ``last`` to one date partition of a table.

    ``run`` identifies the run that made the last write. Compacted folders also have a ``merge`` ID.
    """

    date: str
    first: int
    last: int
    run: str
    merge: str = ""

    @classmethod
    def named(cls, date: str, name: str) -> PartitionFolder:
        first, last, *writer_ids = name.split("-")
        return cls(date, int(first), int(last), *writer_ids)

    @property
    def path(self) -> str:
        return f"{self.date}/{self.first:010d}-{self.last:010d}-{self.run}-{self.merge}".rstrip(
            "-"
        )


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's folders, such as those created by one write."""

    root: Location
    table: Table
    folders: list[PartitionFolder]

    @property
    def dates(self) -> set[str]:
        return {folder.date for folder in self.folders}

    def location(self, folder: PartitionFolder) -> Location:
        return self.root / self.table.name / folder.path

    def read(self) -> DataFrame:
        """Read the slice, applying ``combine`` only to partitions with multiple folders."""
        folder_counts = Counter(folder.date for folder in self.folders)
        folders_to_merge = [
            folder for folder in self.folders if folder_counts[folder.date] > 1
        ]
        if not (self.table.combine and folders_to_merge):
            return self._scan(self.folders)
        single_folders = [
            folder for folder in self.folders if folder_counts[folder.date] == 1
        ]
        return self._scan(single_folders).unionByName(
            self.table.combine(self._scan(folders_to_merge))
        )

    def _scan(self, folders: list[PartitionFolder]) -> DataFrame:
        if not folders:
            return create_empty_df(self.root.spark, self.table.schema)
        paths = [self.location(folder).path for folder in folders]
        return self.root.spark.read.schema(self.table.schema).parquet(*paths)


@dataclass
class Snapshot:
    """The tables as of one commit, with each stream's last batch and each group's checkpoint."""

    root: Location
    version: int
    runs: dict[str, int] = field(default_factory=dict)
    tables: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    checkpoints: dict[str, dict] = field(default_factory=dict)

    def folders(self, table_name: str, date: str) -> list[PartitionFolder]:
        """List a partition's committed folders that have not been superseded, oldest first."""
        all_folders = (
            PartitionFolder.named(date, name)
            for name in (self.root / table_name / date).names()
        )
        active_folders = []
        for folder in sorted(
            all_folders, key=lambda folder: (-folder.last, folder.first)
        ):
            is_committed = folder.last <= self.runs.get(folder.run, 0)
            if is_committed and (
                not active_folders or folder.last < active_folders[-1].first
            ):
                active_folders.append(folder)
        return active_folders[::-1]

    def portion(self, table: Table, dates: Collection[str] | None = None) -> TableSlice:
        dates = (
            (self.root / table.name).names() if dates is None else sorted(set(dates))
        )
        folders = [
            folder for date in dates for folder in self.folders(table.name, date)
        ]
        return TableSlice(self.root, table, folders)

    def read(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given date partitions."""
        return self.portion(table, dates).read()


@dataclass(kw_only=True)
class Transaction(Snapshot):
    """A pending commit with read-your-writes semantics."""

    run: str

    def add(self, table: Table, df: DataFrame) -> TableSlice:
        """Append rows, or upsert them if the table defines ``combine``. Return the written slice.

        Existing rows are neither read nor rewritten; upserts are merged on read.
        """
        return self._append(table, df, self._begin_write(table))

    def add_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> list[TableSlice]:
        """Write to each table as :meth:`add` does, running the Spark jobs concurrently."""
        spark = self.root.spark
        sequence_number = self._begin_write(*dfs_by_table)
        with ThreadPoolExecutor(len(dfs_by_table)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(spark)(self._append),
                    table,
                    df,
                    sequence_number,
                )
                for table, df in dfs_by_table.items()
            ]
        return [future.result() for future in futures]

    def replace(
        self, table: Table, df: DataFrame, dates: Collection[str] | None = None
    ) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df``."""
        existing_dates = self.portion(table, dates).dates
        sequence_number = self._begin_write(table)
        written = self._write(table, df, 0, sequence_number)
        if dates is not None and not written.dates <= set(dates):
            raise ValueError(
                f"rows for {table.name} lie outside the dates that they replace"
            )
        for date in existing_dates - written.dates:
            written.location(
                PartitionFolder(date, 0, sequence_number, self.run)
            ).make_folder()

    def _begin_write(self, *tables: Table) -> int:
        self.tables = sorted({*self.tables, *(table.name for table in tables)})
        self.runs[self.run] = max(self.runs.values(), default=0) + 1
        return self.runs[self.run]

    def _append(self, table: Table, df: DataFrame, sequence_number: int) -> TableSlice:
        return self._write(
            table,
            table.combine(df) if table.combine else df,
            sequence_number,
            sequence_number,
        )

    def _write(self, table: Table, df: DataFrame, first: int, last: int) -> TableSlice:
        df = df.to(StructType.fromDDL(table.schema))
        if not table.date:
            written = TableSlice(
                self.root, table, [PartitionFolder(UNDATED, first, last, self.run)]
            )
            df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                written.location(written.folders[0]).path
            )
            return written
        staging_dir = ManagedDirectory(self.root / "drafts", table.name)
        # Rebalance to avoid small files while still splitting a skewed date across tasks.
        rebalanced = df.withColumn("date", table.folder_date()).hint(
            "rebalance", "date"
        )
        rebalanced.write.options(**_NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            "date"
        ).parquet(staging_dir.path)
        dates = [
            name.removeprefix("date=")
            for name in staging_dir.names()
            if name.startswith("date=")
        ]
        written = TableSlice(
            self.root,
            table,
            [PartitionFolder(date, first, last, self.run) for date in dates],
        )
        for folder in written.folders:
            (staging_dir / f"date={folder.date}").move_to(written.location(folder))
        staging_dir.remove()
        return written


class Store:
    """A transactional table store rooted at one folder of a shared file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, path)
        if set(self.root.path) & set("*?[]{}\\"):
            raise ValueError(f"Spark would read this path as a pattern: {path}")
        # Run IDs used by this instance. The last one is the current run.
        self.own_runs = [uuid.uuid4().hex]
        self._one_writer = threading.Lock()
        self._own_commits: deque[ManagedPath] = deque()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Use a single snapshot for consistent reads across tables."""
        version = self._latest_version()
        commit = json.loads(self.commit_file(version).read_text()) if version else {}
        if version and commit.keys() != set(_COMMITTED_FIELDS):
            raise ValueError(f"{self.root.path} was written in another layout")
        return Snapshot(self.root, version, **commit)

    def read(self, table: Table, dates: Collection[str] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally restricted to the given date partitions."""
        return self.snapshot().read(table, dates)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the ``with`` block exits, or aborts if it raises."""
        with self._one_writer:
            transaction = Transaction(**vars(self.snapshot()), run=self.own_runs[-1])
            transaction.version += 1
            try:
                yield transaction
                self.commit(transaction)
            except BaseException:
                # Switch run IDs: a later commit of the same run would expose the aborted writes.
                self.own_runs.append(uuid.uuid4().hex)
                raise

    def commit(self, transaction: Transaction) -> None:
        """Commit a transaction. Raise ``FileExistsError`` if another writer committed first."""
        if self._latest_version() >= transaction.version:
            raise FileExistsError(f"another writer has committed to {self.root.path}")
        commit = json.dumps(
            {name: getattr(transaction, name) for name in _COMMITTED_FIELDS}
        )
        self._own_commits.append(
            self.commit_file(transaction.version).publish_text(commit)
        )
        if len(self._own_commits) > RETAINED_COMMITS:
            self._own_commits.popleft().remove()

    def commit_file(self, version: int) -> Location:
        return self.root / "commits" / f"{version:010d}.json"

    def _latest_version(self) -> int:
        name = (self.root / "commits").last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0
